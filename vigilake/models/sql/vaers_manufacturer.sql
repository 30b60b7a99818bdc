SELECT row_number() OVER () AS manu_id, *
FROM (SELECT DISTINCT vax_manu FROM vaers_vaccines ORDER BY ALL NULLS FIRST)
