SELECT state, count(*) AS cases
FROM {{vaccine_reports}}
WHERE in_scope AND state IS NOT NULL
GROUP BY ALL ORDER BY cases DESC, state LIMIT 10
