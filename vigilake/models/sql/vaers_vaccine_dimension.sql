SELECT row_number() OVER () AS vax_id, *
FROM (SELECT DISTINCT vax_name, vax_type FROM vaers_vaccines ORDER BY ALL NULLS FIRST)
