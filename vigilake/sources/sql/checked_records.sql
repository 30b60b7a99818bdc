-- One row per archived record: its values as castable text in `v`, and why it cannot load.
WITH typed AS (
    SELECT *, CASE column_type WHEN 'boolean' THEN as_boolean::VARCHAR
                               WHEN 'bigint' THEN as_bigint::VARCHAR
                               WHEN 'double' THEN as_double::VARCHAR
                               WHEN 'date' THEN as_date::VARCHAR
                               ELSE t END AS typed_value
    FROM {{archived_fields}}
    JOIN (SELECT *, count(*) OVER (PARTITION BY feed) AS width FROM {{feed_columns}})
    USING (source, feed, column_no)
    WHERE record_no <> 0
), records AS (
    SELECT feed, record_id, file_name, record_no, field_count, width,
           list(typed_value ORDER BY column_no) AS v,
           arg_min((column_name, t), column_no)
               FILTER (t IS NOT NULL AND typed_value IS NULL) AS bad
    FROM typed
    GROUP BY ALL
)
SELECT *, CASE WHEN field_count < width THEN 'too_few_fields'
               WHEN field_count > width AND feed <> 'symptoms' THEN 'too_many_fields'
               WHEN bad IS NOT NULL THEN 'bad_value' END AS reason
FROM records
