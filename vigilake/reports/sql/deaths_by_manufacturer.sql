SELECT vax_manu AS vaccine_manufacturer, count(*) AS deaths
FROM {{named_vaccinations}}
WHERE died AND vax_manu <> 'UNKNOWN MANUFACTURER'
GROUP BY ALL ORDER BY deaths DESC, vaccine_manufacturer
