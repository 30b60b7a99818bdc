SELECT state, avg(age) AS average_age, count(*) AS deaths
FROM {{vaccine_reports}}
WHERE died AND state IS NOT NULL
GROUP BY ALL ORDER BY deaths DESC, state LIMIT 10
