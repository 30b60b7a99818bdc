SELECT 'vaccine_manufacturer' AS dimension_name, manu_id AS member_id, vax_manu AS member
FROM {{vaers_manufacturer}}
UNION ALL SELECT 'drug_manufacturer', * FROM {{faers_manufacturer}}
UNION ALL SELECT 'active_ingredient', * FROM {{faers_ingredient}}
