SELECT row_number() OVER () AS symptom_id, *
FROM (SELECT vaers_id, COLUMNS('symptom\d') FROM vaers_symptoms ORDER BY ALL NULLS FIRST)
