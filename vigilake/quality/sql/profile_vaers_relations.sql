WITH ids AS (
    SELECT 'events' AS name, vaers_id FROM vaers_events
    UNION ALL SELECT 'symptoms', vaers_id FROM vaers_symptoms
    UNION ALL SELECT 'vaccines', vaers_id FROM vaers_vaccines
)
SELECT l || '_' || r AS relation, * EXCLUDE (l, r),
       CASE WHEN left_rows = left_keys THEN if(right_rows = right_keys, '1-1', '1-N')
            ELSE if(right_rows = right_keys, 'N-1', 'M-N') END AS relationship
FROM (
    SELECT l, r,
           (SELECT count(*) FROM ids WHERE name = l) AS left_rows,
           (SELECT count(*) FROM ids WHERE name = r) AS right_rows,
           (SELECT count(DISTINCT vaers_id) FROM ids WHERE name = l) AS left_keys,
           (SELECT count(DISTINCT vaers_id) FROM ids WHERE name = r) AS right_keys,
           (SELECT count(*) FROM ids WHERE name = l
            AND vaers_id NOT IN (SELECT vaers_id FROM ids WHERE name = r)) AS left_unmatched,
           (SELECT count(*) FROM ids WHERE name = r
            AND vaers_id NOT IN (SELECT vaers_id FROM ids WHERE name = l)) AS right_unmatched,
           (SELECT count(*) FROM ids a JOIN ids b USING (vaers_id)
            WHERE a.name = l AND b.name = r) AS join_rows
    FROM (VALUES ('events', 'symptoms'), ('events', 'vaccines'), ('symptoms', 'vaccines')) t(l, r)
)
