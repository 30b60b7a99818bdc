SELECT date, count(DISTINCT drug_id) AS drug_cases,
       count(*) FILTER (is_drug AND death) AS drug_death,
       count(*) FILTER (is_drug AND stay) AS drug_hospitalization,
       count(DISTINCT vaccine_id) AS vaccine_cases,
       count(*) FILTER (NOT is_drug AND death) AS vaccine_death,
       count(*) FILTER (NOT is_drug AND stay) AS vaccine_hospitalization
FROM {{compared_outcomes}}
GROUP BY ALL HAVING count(DISTINCT is_drug) = 2 ORDER BY date
