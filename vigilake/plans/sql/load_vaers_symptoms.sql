SELECT v[1]::BIGINT AS vaers_id, v[2] AS symptom1, v[3]::DOUBLE AS symptomversion1,
       v[4] AS symptom2, v[5]::DOUBLE AS symptomversion2, v[6] AS symptom3,
       v[7]::DOUBLE AS symptomversion3, v[8] AS symptom4, v[9]::DOUBLE AS symptomversion4,
       v[10] AS symptom5, v[11]::DOUBLE AS symptomversion5
FROM {{checked_records}}
WHERE feed = 'symptoms' AND reason IS NULL
