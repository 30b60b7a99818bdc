SELECT prod_ai AS ingredient, indi_pt AS diagnosis, count(DISTINCT primaryid) AS cases,
       count(DISTINCT primaryid) FILTER (outc_cod = 'DE') AS deaths,
       count(DISTINCT primaryid) FILTER (outc_cod = 'HO') AS hospitalizations
FROM {{cleanse_drugs}}
JOIN faers_indications USING (primaryid)
JOIN faers_demographics USING (primaryid)
LEFT JOIN (SELECT DISTINCT primaryid, outc_cod FROM faers_outcomes) USING (primaryid)
WHERE drug_seq = indi_drug_seq AND indi_pt IS NOT NULL
GROUP BY ALL
