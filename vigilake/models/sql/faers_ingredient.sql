SELECT row_number() OVER () AS ingredient_id, *
FROM (SELECT DISTINCT prod_ai AS active_ingredient FROM {{cleanse_drugs}} ORDER BY ALL)
