SELECT v[1]::BIGINT AS primaryid, v[2]::BIGINT AS caseid, v[3]::BIGINT AS caseversion,
       v[4] AS i_f_code, v[5]::BIGINT AS i_f_code_num, v[6]::BIGINT AS event_dt,
       v[7]::DATE AS event_dt_num, v[8]::BIGINT AS mfr_dt, v[9]::DATE AS mfr_dt_num,
       v[10]::BIGINT AS init_fda_dt, v[11]::DATE AS init_fda_dt_num, v[12]::BIGINT AS fda_dt,
       v[13]::DATE AS fda_dt_num, v[14] AS rept_cod, v[15]::BIGINT AS rept_cod_num,
       v[16] AS auth_num, v[17] AS mfr_num, v[18] AS mfr_sndr, v[19] AS lit_ref,
       v[20]::BIGINT AS age, v[21] AS age_cod, v[22] AS age_grp, v[23] AS age_grp_num, v[24] AS sex,
       v[25] AS e_sub, v[26]::DOUBLE AS wt, v[27] AS wt_cod, v[28]::BIGINT AS rept_dt,
       v[29]::DATE AS rept_dt_num, v[30] AS to_mfr, v[31] AS occp_cod, v[32] AS reporter_country,
       v[33] AS occr_country, v[34]::BIGINT AS occp_cod_num
FROM {{checked_records}}
WHERE feed = 'demographics' AND reason IS NULL
