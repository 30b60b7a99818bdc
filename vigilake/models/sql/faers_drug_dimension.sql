SELECT row_number() OVER () AS drug_id, *
FROM (SELECT DISTINCT drugname AS drug_name FROM faers_drugs ORDER BY ALL NULLS FIRST)
