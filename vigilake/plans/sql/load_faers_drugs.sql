SELECT v[1]::BIGINT AS primaryid, v[2]::BIGINT AS caseid, v[3]::BIGINT AS drug_seq,
       v[4] AS role_cod, v[5] AS drugname, v[6] AS prod_ai, v[7]::BIGINT AS val_vbm, v[8] AS route,
       v[9] AS dose_vbm, v[10]::DOUBLE AS cum_dose_chr, v[11] AS cum_dose_unit, v[12] AS dechal,
       v[13] AS rechal, v[14] AS lot_num, v[15] AS exp_dt, v[16] AS exp_dtstr,
       v[17]::BIGINT AS exp_dt_mult, v[18] AS nda_num, v[19]::DOUBLE AS dose_amt,
       v[20] AS dose_unit, v[21] AS dose_form, v[22] AS dose_freq
FROM {{checked_records}}
WHERE feed = 'drugs' AND reason IS NULL
