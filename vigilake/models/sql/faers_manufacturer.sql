SELECT row_number() OVER () AS manu_id, *
FROM (SELECT DISTINCT mfr_sndr AS drug_manu FROM {{cleanse_demographics}} ORDER BY ALL)
