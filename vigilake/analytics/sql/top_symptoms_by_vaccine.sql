SELECT vax_type,
       row_number() OVER (PARTITION BY vax_type ORDER BY count(*) DESC, symptom) AS symptom_rank,
       symptom, count(*) AS reports, count(*) / of_type AS report_share
FROM (SELECT *, count(*) OVER (PARTITION BY vax_type) AS of_type FROM {{report_types}})
JOIN {{report_symptoms}} USING (vaers_id)
GROUP BY vax_type, symptom, of_type
QUALIFY symptom_rank <= 10
