WITH compared AS (
    SELECT primaryid,
           unnest(['null_sender', 'negative_age',
                   if(given.age_cod = 'HR', 'adult_in_hours', 'adult_in_weeks'),
                   'adult_in_days', 'listed_event_date']) AS rule_name,
           unnest(['mfr_sndr', 'age', 'age_cod', 'age_grp', 'event_dt_num']) AS column_name,
           unnest([given.mfr_sndr, given.age::VARCHAR, given.age_cod, given.age_grp,
                   given.event_dt_num::VARCHAR]) AS old_value,
           unnest([fixed.mfr_sndr, fixed.age::VARCHAR, fixed.age_cod, fixed.age_grp,
                   fixed.event_dt_num::VARCHAR]) AS new_value
    FROM faers_demographics given JOIN {{cleanse_demographics}} fixed USING (primaryid)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT primaryid, 'null_ingredient', 'prod_ai', NULL, 'UNKNOWN'
FROM faers_drugs WHERE prod_ai IS NULL
