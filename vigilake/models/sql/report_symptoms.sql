SELECT DISTINCT vaers_id, symptom
FROM (SELECT vaers_id, unnest([symptom1, symptom2, symptom3, symptom4, symptom5]) AS symptom
      FROM vaers_symptoms)
WHERE symptom IS NOT NULL
