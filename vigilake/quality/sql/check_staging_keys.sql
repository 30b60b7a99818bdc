WITH keyed(table_name, key, whole_row) AS (
    SELECT 'vaers_events', vaers_id::VARCHAR, to_json(t) FROM vaers_events t
    UNION ALL SELECT 'vaers_symptoms', vaers_id::VARCHAR, to_json(t) FROM vaers_symptoms t
    UNION ALL SELECT 'vaers_vaccines', vaers_id::VARCHAR, to_json(t) FROM vaers_vaccines t
    UNION ALL SELECT 'faers_demographics', primaryid::VARCHAR, to_json(t) FROM faers_demographics t
    UNION ALL SELECT 'faers_drugs', primaryid || '/' || drug_seq, to_json(t) FROM faers_drugs t
    UNION ALL SELECT 'faers_reactions', primaryid || '/' || pt, to_json(t) FROM faers_reactions t
    UNION ALL SELECT 'faers_outcomes', primaryid || '/' || outc_cod, to_json(t)
              FROM faers_outcomes t
    UNION ALL SELECT 'faers_indications', primaryid || '/' || indi_drug_seq, to_json(t)
              FROM faers_indications t
)
SELECT table_name, count(whole_row) AS row_count, count(whole_row) - count(key) AS null_keys,
       count(DISTINCT key) AS distinct_keys, count(DISTINCT whole_row) AS distinct_rows,
       distinct_keys = row_count AS key_passed, distinct_rows = row_count AS rows_passed
FROM (SELECT DISTINCT source || '_' || feed AS table_name FROM {{feed_columns}})
LEFT JOIN keyed USING (table_name)
GROUP BY table_name
