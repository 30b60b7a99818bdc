SELECT sex, count(DISTINCT drug_id) AS drug_cases,
       count(*) FILTER (is_drug AND death) AS drug_death,
       count(*) FILTER (is_drug AND stay) AS drug_hospitalization,
       count(*) FILTER (is_drug AND threat) AS drug_life_threat,
       count(*) FILTER (is_drug AND disability) AS drug_disability,
       count(DISTINCT vaccine_id) AS vaccine_cases,
       count(*) FILTER (NOT is_drug AND death) AS vaccine_death,
       count(*) FILTER (NOT is_drug AND stay) AS vaccine_hospitalization,
       count(*) FILTER (NOT is_drug AND threat) AS vaccine_life_threat,
       count(*) FILTER (NOT is_drug AND disability) AS vaccine_disability
FROM {{compared_outcomes}}
WHERE sex IN ('F', 'M')
GROUP BY ALL HAVING count(DISTINCT is_drug) = 2 ORDER BY sex
