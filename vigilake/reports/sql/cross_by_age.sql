SELECT age, count(DISTINCT drug_id) AS drug_cases,
       nullif(count(DISTINCT vaccine_id), 0) AS vaccine_cases
FROM {{compared_outcomes}}
WHERE age IS NOT NULL
GROUP BY ALL HAVING bool_or(is_drug) ORDER BY age
