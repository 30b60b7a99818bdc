SELECT * REPLACE (coalesce(v_fundby, 'UNK') AS v_fundby, coalesce(vax_route, 'UN') AS vax_route,
                  coalesce(vax_site, 'UN') AS vax_site)
FROM {{vaers_vaccination}} LEFT JOIN {{vaers_vaccine_dimension}} USING (vax_id)
