WITH patient AS MATERIALIZED {{vaers_patient_entity}},
event AS MATERIALIZED {{vaers_adverse_event}},
symptom AS MATERIALIZED {{vaers_symptom_entity}},
vaccine AS MATERIALIZED {{vaers_vaccine_dimension}},
maker AS MATERIALIZED {{vaers_manufacturer}},
vaccination AS MATERIALIZED {{vaers_vaccination}},
checks(table_name, check_name, row_count, sound_rows) AS (
    SELECT 'patient', unnest(['pk', 'duplicates', 'fk_vaers_id']), count(*),
           unnest([count(DISTINCT patient_id),
                   count(DISTINCT row(*COLUMNS(* EXCLUDE (patient_id)))),
                   count(*) FILTER (vaers_id IN (SELECT vaers_id FROM event))])
    FROM patient
    UNION ALL
    SELECT 'adverse_event', unnest(['pk', 'duplicates']), count(*),
           unnest([count(DISTINCT vaers_id), count(DISTINCT row(*COLUMNS(*)))])
    FROM event
    UNION ALL
    SELECT 'symptom', unnest(['pk', 'duplicates', 'fk_vaers_id']), count(*),
           unnest([count(DISTINCT symptom_id),
                   count(DISTINCT row(*COLUMNS(* EXCLUDE (symptom_id)))),
                   count(*) FILTER (vaers_id IN (SELECT vaers_id FROM event))])
    FROM symptom
    UNION ALL
    SELECT 'vaccine', unnest(['pk', 'duplicates']), count(*),
           unnest([count(DISTINCT vax_id), count(DISTINCT row(vax_name, vax_type))])
    FROM vaccine
    UNION ALL
    SELECT 'manufacturer', unnest(['pk', 'duplicates']), count(*),
           unnest([count(DISTINCT manu_id), count(DISTINCT row(vax_manu))])
    FROM maker
    UNION ALL
    SELECT 'vaccination', unnest(['pk', 'duplicates', 'fk_vaers_id', 'fk_vax_id', 'fk_manu_id']),
           count(*),
           unnest([count(DISTINCT vaccination_id),
                   count(DISTINCT row(*COLUMNS(* EXCLUDE (vaccination_id)))),
                   count(*) FILTER (vaers_id IN (SELECT vaers_id FROM event)),
                   count(*) FILTER (vax_id IN (SELECT vax_id FROM vaccine)),
                   count(*) FILTER (manu_id IN (SELECT manu_id FROM maker))])
    FROM vaccination
)
SELECT table_name, check_name, row_count, row_count - sound_rows AS violations,
       row_count = sound_rows AS passed
FROM (FROM checks
      UNION ALL
      -- Standardising changes no key and no row count.
      SELECT * REPLACE (table_name || '_std' AS table_name) FROM checks
      WHERE table_name IN ('adverse_event', 'vaccination') AND check_name <> 'duplicates')
