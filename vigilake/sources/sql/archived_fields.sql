-- One row per field of every archived record, with its value under each type that it fits.
WITH records AS (
    SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM (SELECT 'vaers' AS source, * FROM vaers_csv
          UNION ALL
          SELECT 'faers', * FROM faers_csv)
    SEMI JOIN {{feed_columns}} USING (source, feed)
), unquoted AS (
    SELECT * EXCLUDE (field), if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS field
    FROM (SELECT * EXCLUDE (csv_text, fields), len(fields) AS field_count,
                 unnest(fields) AS field, generate_subscripts(fields, 1) AS column_no
          FROM records)
), texts AS (
    SELECT *, if(field = '' OR source = 'faers' AND field IN ('None', 'NaN'), NULL, field) AS t
    FROM unquoted
)
SELECT *,
       CASE t WHEN 'Y' THEN true WHEN 'N' THEN false END AS as_boolean,
       CASE WHEN regexp_full_match(t, '-?\d+(\.0)?')
            THEN try_cast(split_part(t, '.', 1) AS BIGINT) END AS as_bigint,
       CASE WHEN regexp_full_match(t, '-?\d+(\.\d+)?') THEN try_cast(t AS DOUBLE) END AS as_double,
       CASE WHEN t LIKE '0000%' OR t LIKE '%0000' THEN NULL
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')
            WHEN source = 'faers' THEN NULL
            WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
            WHEN regexp_full_match(t, '\d\d-\d\d-\d\d') THEN try_strptime(t, '%m-%d-%y')
       END::DATE AS as_date
FROM texts
