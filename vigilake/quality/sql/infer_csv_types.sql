WITH fields AS MATERIALIZED {{archived_fields}},
headers AS (
    SELECT * FROM fields WHERE record_no = 0
    QUALIFY record_id = min(record_id) OVER (PARTITION BY feed)
)
SELECT h.feed, h.column_no, lower(h.field) AS column_name,
       CASE WHEN count(f.t) = 0 OR lower(h.field) IN ('recovd', 'birth_defect') THEN 'string'
            WHEN count(f.as_boolean) = count(f.t) THEN 'boolean'
            WHEN count(f.as_bigint) = count(f.t) THEN 'bigint'
            WHEN count(f.as_double) = count(f.t) THEN 'double'
            WHEN count(f.as_date) = count(f.t) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(f.t) AS filled
FROM headers h
LEFT JOIN (FROM fields WHERE record_no <> 0) f USING (feed, field_count, column_no)
GROUP BY h.feed, h.column_no, h.field
