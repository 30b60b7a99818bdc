WITH report AS MATERIALIZED {{faers_case_entity}},
maker AS MATERIALIZED {{faers_manufacturer}},
drug AS MATERIALIZED {{faers_drug_dimension}},
ingredient AS MATERIALIZED {{faers_ingredient}},
administration AS MATERIALIZED {{faers_administration_entity}},
checks(table_name, check_name, row_count, violations) AS (
    SELECT table_name, unnest(['pk', 'fk_case_id']), count(id),
           unnest([count(id) - count(DISTINCT id),
                   count(id) - count(*) FILTER (case_id IN (SELECT case_id FROM report))])
    FROM (SELECT unnest(['patient', 'patient_final', 'adverse_event', 'reaction',
                         'administration']) AS table_name)
    LEFT JOIN (
        SELECT 'patient' AS table_name, patient_id AS id, case_id FROM {{faers_patient}}
        UNION ALL SELECT 'patient_final', patient_id, case_id FROM {{faers_age_years}}
        UNION ALL SELECT 'adverse_event', event_id, case_id FROM {{faers_adverse_event_entity}}
        UNION ALL SELECT 'reaction', reaction_id, case_id FROM {{faers_reaction_entity}}
        UNION ALL SELECT 'administration', admin_id, case_id FROM administration
    ) USING (table_name)
    GROUP BY table_name
    UNION ALL SELECT 'manufacturer', 'pk', count(*), count(*) - count(DISTINCT manu_id) FROM maker
    UNION ALL SELECT 'drug', 'pk', count(*), count(*) - count(DISTINCT drug_id) FROM drug
    UNION ALL
    SELECT 'active_ingredient', 'pk', count(*), count(*) - count(DISTINCT ingredient_id)
    FROM ingredient
    UNION ALL
    SELECT 'case', unnest(['pk', 'fk_manu_id']), count(*),
           count(*) - unnest([count(DISTINCT case_id),
                              count(*) FILTER (manu_id IN (SELECT manu_id FROM maker))])
    FROM report
    UNION ALL
    SELECT 'administration', unnest(['fk_drug_id', 'fk_ingredient_id']), count(*),
           count(*) - unnest([
               count(*) FILTER (drug_id IN (SELECT drug_id FROM drug)),
               count(*) FILTER (ingredient_id IN (SELECT ingredient_id FROM ingredient))])
    FROM administration
    UNION ALL
    SELECT 'diagnosis', unnest(['pk', 'fk_admin_id']), count(*),
           count(*) - unnest([count(DISTINCT diagnosis_id),
                              count(*) FILTER (admin_id IN (SELECT admin_id FROM administration))])
    FROM {{faers_diagnosis_entity}}
    UNION ALL
    SELECT 'patient_final', 'rows_kept', count(*) FILTER (convertible),
           count(*) FILTER (NOT convertible)
    FROM {{drug_reports}}
)
SELECT *, violations = 0 AS passed FROM checks
