SELECT vax_name, vax_type, symptom1, symptom2, symptom3
FROM {{vaccine_symptom_full_join}} JOIN vaers_events USING (vaers_id)
WHERE found_in = 'both' AND recovd = 'Y' AND state = 'TX'
