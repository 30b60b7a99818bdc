SELECT * EXCLUDE (convertible)
FROM (SELECT row_number() OVER (ORDER BY primaryid), primaryid, sex, age_yrs, age_grp, wt, wt_cod,
             convertible
      FROM {{drug_reports}}
) AS t(patient_id, case_id, sex, age_yrs, age_group, weight, weight_unit, convertible)
WHERE convertible
