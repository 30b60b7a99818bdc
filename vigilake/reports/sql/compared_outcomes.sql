-- The reports that the comparisons cover: one row per drug outcome or vaccine report.
SELECT primaryid AS drug_id, NULL AS vaccine_id, true AS is_drug, event_dt_num AS date,
       if(convertible, sex, NULL) AS sex, age_yrs AS age, outc_cod = 'DE' AS death,
       outc_cod = 'HO' AS stay, outc_cod = 'LT' AS threat, outc_cod = 'DS' AS disability
FROM {{drug_reports}} LEFT JOIN faers_outcomes USING (primaryid)
WHERE in_scope
UNION ALL
SELECT NULL, vaers_id, false, onset_date, sex, age, died, hospital, l_threat, disable
FROM {{vaccine_reports}}
WHERE in_scope
