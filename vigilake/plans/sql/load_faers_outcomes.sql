SELECT v[1]::BIGINT AS primaryid, v[2]::BIGINT AS caseid, v[3] AS outc_cod
FROM {{checked_records}}
WHERE feed = 'outcomes' AND reason IS NULL
