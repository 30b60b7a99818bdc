SELECT datedied, vax_date, vax_name, vax_type, vax_manu
FROM vaers_events JOIN vaers_vaccines USING (vaers_id)
WHERE died
ORDER BY 1 DESC NULLS LAST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST
LIMIT 12
