SELECT row_number() OVER () AS patient_id, *
FROM (SELECT primaryid, sex, age, age_cod, age_grp, wt, wt_cod
      FROM {{cleanse_demographics}}
      ORDER BY ALL NULLS FIRST
) AS t(case_id, sex, age, age_unit, age_group, weight, weight_unit)
