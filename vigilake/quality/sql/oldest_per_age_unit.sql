SELECT age_cod AS age_unit, primaryid, age, age_yrs,
       row_number() OVER (PARTITION BY age_cod ORDER BY age DESC, primaryid) AS age_rank
FROM {{drug_reports}}
WHERE age_yrs IS NOT NULL
QUALIFY age_rank <= 5
