SELECT sex, count(*) AS hospitalizations
FROM vaers_events
WHERE hospital AND sex <> 'U'
GROUP BY ALL ORDER BY hospitalizations DESC, sex
