WITH counts(rule_name, repaired, row_count, offending) AS (
    SELECT unnest(['null_sender', 'negative_age', 'adult_in_hours', 'adult_in_weeks',
                   'adult_in_days', 'listed_event_date', 'impossible_event_year']),
           repaired, count(primaryid),
           unnest([count(primaryid) FILTER (mfr_sndr IS NULL),
                   count(*) FILTER (age < 0),
                   count(*) FILTER (age_grp = 'A' AND age_cod = 'HR'),
                   count(*) FILTER (age_grp = 'A' AND age_cod = 'WK'),
                   count(*) FILTER (age_grp = 'A' AND age_cod = 'DY'),
                   count(*) FILTER (event_dt_num IN {{mistyped_event_dates}}),
                   count(*) FILTER (year(event_dt_num) NOT BETWEEN 1900 AND 2018)])
    FROM (VALUES (false), (true)) AS stages(repaired)
    LEFT JOIN (SELECT false AS repaired, * FROM faers_demographics
               UNION ALL SELECT true, * FROM {{cleanse_demographics}}) USING (repaired)
    GROUP BY repaired
    UNION ALL SELECT 'null_ingredient', false, count(*), count(*) - count(prod_ai) FROM faers_drugs
    UNION ALL
    SELECT 'null_ingredient', true, count(*), count(*) - count(prod_ai) FROM {{cleanse_drugs}}
)
SELECT rule_name, row_count, max(offending) FILTER (NOT repaired) AS offending_before,
       max(offending) FILTER (repaired) AS offending_after, offending_after = 0 AS passed
FROM counts
GROUP BY rule_name, row_count
