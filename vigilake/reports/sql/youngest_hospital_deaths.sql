FROM vaers_events WHERE died AND hospital AND age_yrs IS NOT NULL
ORDER BY age_yrs, vaers_id LIMIT 10
