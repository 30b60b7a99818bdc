SELECT row_number() OVER () AS patient_id, *
FROM (SELECT vaers_id, state, age AS age_yrs, sex, allergies
      FROM {{vaccine_reports}}
      ORDER BY ALL NULLS FIRST)
