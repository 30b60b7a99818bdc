SELECT state, count(*) FILTER (died) AS deaths
FROM vaers_events
WHERE state IS NOT NULL
GROUP BY state
QUALIFY deaths > avg(deaths) OVER ()
ORDER BY deaths DESC, state LIMIT 10
