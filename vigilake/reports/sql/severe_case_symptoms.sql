SELECT vax_date, symptom1, symptom2, symptom3
FROM vaers_events LEFT JOIN vaers_symptoms USING (vaers_id)
WHERE er_visit AND l_threat
ORDER BY vax_date DESC NULLS LAST
