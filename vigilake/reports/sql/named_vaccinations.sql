-- The modeled vaccinations with their names and their reports.
SELECT vax_name, vax_manu, age, died, hospital
FROM {{vaers_vaccination}}
JOIN {{vaccine_reports}} USING (vaers_id)
LEFT JOIN {{vaers_vaccine_dimension}} USING (vax_id)
LEFT JOIN {{vaers_manufacturer}} USING (manu_id)
