-- The first field of a drug record is its report id, and the sixth its active ingredient.
SELECT file_name, count(*) - count(reason) AS loaded, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND coalesce(v[6], 'UNKNOWN') = 'UNKNOWN')
           AS unknown_ingredients,
       count(DISTINCT v[1]) FILTER (reason IS NULL) AS reports
FROM {{checked_records}}
WHERE feed = 'drugs'
GROUP BY ALL
