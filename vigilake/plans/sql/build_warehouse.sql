WITH vaers_events AS MATERIALIZED {{load_vaers_events}},
faers_demographics AS MATERIALIZED {{load_faers_demographics}},
faers_outcomes AS MATERIALIZED {{load_faers_outcomes}}
SELECT * FROM {{cross_by_month}}
