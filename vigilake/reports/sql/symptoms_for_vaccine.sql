SELECT symptom1, symptom2, symptom3
FROM {{vaccine_symptom_full_join}}
WHERE vax_type = 'HPVX'
ORDER BY vaers_id DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 12
