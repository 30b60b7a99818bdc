SELECT v[1]::BIGINT AS primaryid, v[2]::BIGINT AS caseid, v[3] AS pt, v[4] AS drug_rec_act
FROM {{checked_records}}
WHERE feed = 'reactions' AND reason IS NULL
