SELECT DISTINCT vaers_id, vax_type FROM vaers_vaccines WHERE vax_type IS NOT NULL
