SELECT view_name, count(drug_cases) AS row_count,
       coalesce(sum(drug_cases), 0)::BIGINT AS drug_cases,
       coalesce(sum(vaccine_cases), 0)::BIGINT AS vaccine_cases,
       if(view_name = 'cases_by_age', NULL, coalesce(sum(drug_death), 0))::BIGINT AS drug_death,
       if(view_name = 'cases_by_age', NULL, coalesce(sum(vaccine_death), 0))::BIGINT
           AS vaccine_death
FROM (SELECT 'cases_by_' || unnest(['age', 'month', 'gender', 'date']) AS view_name)
LEFT JOIN (
    SELECT 'cases_by_age' AS view_name, * FROM {{cross_by_age}}
    UNION ALL BY NAME SELECT 'cases_by_month' AS view_name, * FROM {{cross_by_month}}
    UNION ALL BY NAME SELECT 'cases_by_gender' AS view_name, * FROM {{cross_by_sex}}
    UNION ALL BY NAME SELECT 'cases_by_date' AS view_name, * FROM {{cross_by_date}}
) USING (view_name)
GROUP BY view_name
