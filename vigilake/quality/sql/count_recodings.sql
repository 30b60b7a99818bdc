WITH given AS (
    FROM (SELECT vaers_id, COLUMNS(* EXCLUDE (vaers_id))::VARCHAR FROM {{vaers_adverse_event}})
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (
        recovd, birth_defect, died, l_threat, ofc_visit, er_visit, er_ed_visit, hospital, x_stay,
        disable))
), standard AS (
    FROM (SELECT vaers_id, COLUMNS(* EXCLUDE (vaers_id))::VARCHAR FROM {{standardize_events}})
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (vaers_id))))
), doses AS (
    SELECT unnest(['v_fundby', 'vax_route', 'vax_site']) AS column_name,
           unnest([v_fundby, vax_route, vax_site]) AS old_value
    FROM vaers_vaccines JOIN vaers_events USING (vaers_id)
)
SELECT *, count(*) AS row_count
FROM (SELECT column_name, old_value, new_value
      FROM given JOIN standard USING (vaers_id, column_name)
      UNION ALL
      SELECT *, coalesce(old_value, if(column_name = 'v_fundby', 'UNK', 'UN')) FROM doses)
GROUP BY ALL
