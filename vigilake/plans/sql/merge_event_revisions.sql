SELECT * FROM vaers_events ANTI JOIN vaers_revisions USING (vaers_id)
UNION ALL
SELECT * EXCLUDE (revision_id, revised_at, withdrawn)
FROM vaers_revisions
QUALIFY row_number() OVER (PARTITION BY vaers_id ORDER BY revised_at DESC, revision_id DESC) = 1
    AND NOT withdrawn
