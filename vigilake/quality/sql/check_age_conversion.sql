SELECT age_cod AS age_unit, count(*) AS rows_before,
       count(*) FILTER (convertible) AS rows_after, rows_before = rows_after AS passed,
       min(age_yrs) AS min_years, max(age_yrs) AS max_years
FROM {{drug_reports}}
GROUP BY age_cod
