SELECT report, label, cases, deaths, recovered, hospitalizations, num_manufacturers,
       max_patient_age, min_patient_age, average_age
FROM (
    SELECT 'cases_by_date' AS report, date::VARCHAR AS label, * FROM {{cases_by_date}}
    UNION ALL BY NAME
    SELECT 'cases_by_state' AS report, state::VARCHAR AS label, * FROM {{cases_by_state}}
    UNION ALL BY NAME
    SELECT 'deaths_by_vaccine' AS report, vaccine_name::VARCHAR AS label, * FROM {{deaths_by_vaccine}}
    UNION ALL BY NAME
    SELECT 'death_age_by_state' AS report, state::VARCHAR AS label, * FROM {{death_age_by_state}}
    UNION ALL BY NAME
    SELECT 'deaths_by_manufacturer' AS report, vaccine_manufacturer::VARCHAR AS label, * FROM {{deaths_by_manufacturer}}
    UNION ALL BY NAME
    SELECT 'multi_maker_vaccines' AS report, vaccine_name::VARCHAR AS label, * FROM {{multi_maker_vaccines}}
    UNION ALL BY NAME
    SELECT 'states_above_average' AS report, state::VARCHAR AS label, * FROM {{states_above_average}}
    UNION ALL BY NAME
    SELECT 'deaths_by_age' AS report, age::VARCHAR AS label, * FROM {{deaths_by_age}}
    UNION ALL BY NAME
    SELECT 'hospitalizations_by_sex' AS report, sex::VARCHAR AS label, * FROM {{hospitalizations_by_sex}}
    UNION ALL BY NAME
    SELECT 'hospitalizations_by_vaccine' AS report, vax_name::VARCHAR AS label, * FROM {{hospitalizations_by_vaccine}}
)
