SELECT vax_name, count(*) AS hospitalizations
FROM {{named_vaccinations}}
WHERE hospital AND vax_name IS NOT NULL
GROUP BY ALL ORDER BY hospitalizations DESC, vax_name LIMIT 10
