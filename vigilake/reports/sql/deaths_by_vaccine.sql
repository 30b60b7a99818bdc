SELECT vax_name AS vaccine_name, count(*) AS deaths,
       max(age) AS max_patient_age, min(age) AS min_patient_age
FROM {{named_vaccinations}}
WHERE died AND vax_name IS NOT NULL
GROUP BY ALL HAVING deaths > 5 AND count(age) > 0
ORDER BY deaths DESC, vaccine_name
