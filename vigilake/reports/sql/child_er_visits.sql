FROM vaers_events WHERE er_visit AND age_yrs < 10 ORDER BY sex NULLS FIRST, vaers_id LIMIT 20
