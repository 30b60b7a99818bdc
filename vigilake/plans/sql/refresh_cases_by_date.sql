WITH revised AS {{merge_event_revisions}}
FROM (WITH vaers_events AS (FROM revised) FROM {{daily_vaccine_cases}})
