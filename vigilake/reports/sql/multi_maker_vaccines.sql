SELECT vax_name AS vaccine_name, count(DISTINCT vax_manu) AS num_manufacturers
FROM {{named_vaccinations}}
WHERE vax_name IS NOT NULL AND vax_manu <> 'UNKNOWN MANUFACTURER'
GROUP BY ALL HAVING num_manufacturers > 1 ORDER BY vaccine_name
