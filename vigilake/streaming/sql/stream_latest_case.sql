SELECT caseid, primaryid, caseversion, fda_dt_num, event_dt_num, age, age_cod, sex, occr_country,
       count(*) OVER (PARTITION BY caseid) AS versions
FROM faers_demographics
QUALIFY row_number() OVER (PARTITION BY caseid ORDER BY caseversion DESC, primaryid DESC) = 1
