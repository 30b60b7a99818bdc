SELECT vax_name, vax_type, vax_manu
FROM {{vaccine_symptom_full_join}}
WHERE 'Blindness' IN (symptom1, symptom2, symptom3)
ORDER BY ALL NULLS FIRST
LIMIT 12
