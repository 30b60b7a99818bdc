SELECT row_number() OVER () AS vaccination_id, *
FROM (SELECT DISTINCT vaers_id, vax_date, vax_id, manu_id, v_adminby, v_fundby, vax_route, vax_site
      FROM vaers_vaccines
      JOIN vaers_events USING (vaers_id)
      LEFT JOIN {{vaers_vaccine_dimension}} USING (vax_name)
      LEFT JOIN {{vaers_manufacturer}} USING (vax_manu)
      ORDER BY ALL NULLS FIRST)
