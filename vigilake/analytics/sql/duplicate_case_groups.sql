WITH RECURSIVE tags AS (
    SELECT primaryid,
           unnest(['case ' || caseid, 'authority ' || auth_num, 'maker ' || mfr_num]) AS tag
    FROM faers_demographics
), links AS (
    SELECT DISTINCT a.primaryid AS src, b.primaryid AS dst
    FROM tags a JOIN tags b USING (tag)
    WHERE regexp_matches(tag, '[0-9]')
), reached(primaryid, other) AS (
    FROM links
    UNION
    SELECT primaryid, dst FROM reached JOIN links ON other = src
)
SELECT reached.primaryid, min(other) AS group_id, count(*) AS group_reports,
       count(DISTINCT caseid) AS group_cases
FROM reached JOIN faers_demographics report ON other = report.primaryid
GROUP BY ALL
