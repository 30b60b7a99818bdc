SELECT onset_date AS date, count(*) AS cases, count(*) FILTER (died) AS deaths,
       count(*) FILTER (recovd = 'Y') AS recovered
FROM vaers_events
WHERE onset_date IS NOT NULL
GROUP BY ALL
