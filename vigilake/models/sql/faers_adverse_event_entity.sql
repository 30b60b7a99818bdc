SELECT row_number() OVER () AS event_id, *
FROM (SELECT primaryid, event_dt_num, occr_country, outc_cod
      FROM {{cleanse_demographics}} LEFT JOIN faers_outcomes USING (primaryid)
      ORDER BY ALL NULLS FIRST
) AS t(case_id, event_date, country, outcome)
