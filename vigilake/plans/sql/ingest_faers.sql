WITH faers_demographics AS MATERIALIZED {{load_faers_demographics}},
faers_drugs AS MATERIALIZED {{load_faers_drugs}},
repairs(feed, changed_rows, filled_nulls) AS (
    SELECT 'demographics', count(*), count(*) - count(mfr_sndr)
    FROM (FROM faers_demographics EXCEPT ALL FROM {{cleanse_demographics}})
    UNION ALL
    SELECT 'drugs', count(*), count(*) FROM faers_drugs WHERE prod_ai IS NULL
)
SELECT feed, count(record_id) AS records, count(record_id) - count(reason) AS loaded,
       count(reason) AS rejected, coalesce(changed_rows, 0) AS repaired,
       coalesce(sum(width - list_count(v)) FILTER (reason IS NULL), 0)::BIGINT
           - coalesce(filled_nulls, 0) AS null_values
FROM (SELECT DISTINCT feed FROM {{feed_columns}} WHERE source = 'faers')
LEFT JOIN {{checked_records}} USING (feed)
LEFT JOIN repairs USING (feed)
GROUP BY feed, changed_rows, filled_nulls
