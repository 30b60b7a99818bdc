SELECT * REPLACE (coalesce(prod_ai, 'UNKNOWN') AS prod_ai) FROM faers_drugs
