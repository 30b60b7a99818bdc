SELECT 'v_cases_by_date' AS view_name, date::VARCHAR AS label, cases, deaths, recovered
FROM {{daily_vaccine_cases}}
UNION ALL
SELECT 'v_cases_by_state', state, count(*), NULL, NULL
FROM {{vaccine_reports}} WHERE in_scope AND state IS NOT NULL GROUP BY state
UNION ALL
SELECT 'v_deaths_by_age', age::VARCHAR, NULL, count(*), NULL
FROM {{vaccine_reports}} WHERE in_scope AND died AND age IS NOT NULL GROUP BY age
