SELECT 'vaccine' AS product_kind, vaers_id AS report_id, onset_date AS event_date,
       if(sex IN ('F', 'M'), sex, NULL) AS sex, age AS age_yrs, died IS TRUE AS died,
       hospital IS TRUE AS hospitalized, l_threat IS TRUE AS life_threat,
       disable IS TRUE AS disabled
FROM {{vaccine_reports}}
UNION ALL
SELECT 'drug', primaryid, event_dt_num, if(sex IN ('F', 'M'), sex, NULL), age_yrs,
       bool_or(outc_cod = 'DE') IS TRUE, bool_or(outc_cod = 'HO') IS TRUE,
       bool_or(outc_cod = 'LT') IS TRUE, bool_or(outc_cod = 'DS') IS TRUE
FROM {{drug_reports}} LEFT JOIN faers_outcomes USING (primaryid)
GROUP BY ALL
