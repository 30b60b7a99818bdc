SELECT vaers_id,
       CASE WHEN s.vaers_id IS NULL THEN 'vaccines'
            WHEN v.vaers_id IS NULL THEN 'symptoms' ELSE 'both' END AS found_in,
       vax_name, vax_type, vax_manu, COLUMNS('symptom\d')
FROM vaers_vaccines v FULL JOIN vaers_symptoms s USING (vaers_id)
