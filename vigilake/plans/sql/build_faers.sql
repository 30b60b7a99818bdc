WITH faers_demographics AS MATERIALIZED {{load_faers_demographics}},
faers_drugs AS MATERIALIZED {{load_faers_drugs}},
faers_reactions AS MATERIALIZED {{load_faers_reactions}},
faers_outcomes AS MATERIALIZED {{load_faers_outcomes}},
faers_indications AS MATERIALIZED {{load_faers_indications}}
SELECT 'staging' AS zone_name, feed AS table_name, loaded AS row_count, rejected AS violations
FROM {{ingest_faers}}
UNION ALL
SELECT 'modeled', table_name, row_count, sum(violations)::BIGINT FROM {{model_faers}} GROUP BY ALL
