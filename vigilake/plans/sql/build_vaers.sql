WITH vaers_events AS MATERIALIZED {{load_vaers_events}},
vaers_symptoms AS MATERIALIZED {{load_vaers_symptoms}},
vaers_vaccines AS MATERIALIZED {{load_vaers_vaccines}}
SELECT 'staging' AS zone_name, feed AS table_name, loaded AS row_count, rejected AS violations
FROM {{ingest_vaers}}
UNION ALL
SELECT 'modeled', table_name, row_count, sum(violations)::BIGINT FROM {{model_vaers}} GROUP BY ALL
