SELECT v[1]::BIGINT AS vaers_id, v[2]::DATE AS recvdate, v[3] AS state, v[4]::DOUBLE AS age_yrs,
       v[5]::DOUBLE AS cage_yr, v[6]::DOUBLE AS cage_mo, v[7] AS sex, v[8]::BOOLEAN AS died,
       v[9]::DATE AS datedied, v[10]::BOOLEAN AS l_threat, v[11]::BOOLEAN AS er_visit,
       v[12]::BOOLEAN AS hospital, v[13]::BIGINT AS hospdays, v[14]::BOOLEAN AS x_stay,
       v[15]::BOOLEAN AS disable, v[16] AS recovd, v[17]::DATE AS vax_date,
       v[18]::DATE AS onset_date, v[19]::BIGINT AS numdays, v[20] AS lab_data, v[21] AS v_adminby,
       v[22] AS v_fundby, v[23] AS other_meds, v[24] AS cur_ill, v[25] AS history,
       v[26] AS prior_vax, v[27] AS splttype, v[28]::BIGINT AS form_vers,
       v[29]::DATE AS todays_date, v[30] AS birth_defect, v[31]::BOOLEAN AS ofc_visit,
       v[32]::BOOLEAN AS er_ed_visit, v[33] AS allergies
FROM {{checked_records}}
WHERE feed = 'events' AND reason IS NULL
