SELECT age, count(*) AS deaths
FROM {{vaccine_reports}}
WHERE in_scope AND died AND age IS NOT NULL
GROUP BY ALL ORDER BY deaths DESC, age LIMIT 10
