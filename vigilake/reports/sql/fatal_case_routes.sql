SELECT vax_date, onset_date, vax_route
FROM vaers_events JOIN vaers_vaccines USING (vaers_id)
WHERE died
ORDER BY 1 DESC NULLS LAST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 12
