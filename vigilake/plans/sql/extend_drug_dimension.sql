SELECT *, row_number() OVER (ORDER BY is_new, drug_name NULLS FIRST) AS drug_id,
       if(is_new, NULL, drug_id) AS previous_id
FROM (SELECT drugname AS drug_name, bool_and(delivered) AS is_new
      FROM (SELECT drugname, false AS delivered FROM faers_drugs
            UNION ALL SELECT drugname, true FROM {{load_faers_drugs}})
      GROUP BY ALL)
