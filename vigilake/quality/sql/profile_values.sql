WITH cells(column_name, number, value_text) AS (
    SELECT 'mfr_sndr', NULL, mfr_sndr FROM faers_demographics
    UNION ALL SELECT 'age', age, age::VARCHAR FROM faers_demographics
    UNION ALL SELECT 'age_cod', NULL, age_cod FROM faers_demographics
    UNION ALL SELECT 'age_grp', NULL, age_grp FROM faers_demographics
    UNION ALL SELECT 'event_dt_num', event_dt_num - DATE '1970-01-01', event_dt_num::VARCHAR
              FROM faers_demographics
    UNION ALL SELECT 'prod_ai', NULL, prod_ai FROM faers_drugs
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name
                          ORDER BY number NULLS FIRST, value_text NULLS FIRST) AS sort_rank,
       value_text, count(*) AS row_count
FROM cells
GROUP BY column_name, number, value_text
