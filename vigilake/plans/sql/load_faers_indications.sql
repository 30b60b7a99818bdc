SELECT v[1]::BIGINT AS primaryid, v[2]::BIGINT AS caseid, v[3]::BIGINT AS indi_drug_seq,
       v[4] AS indi_pt
FROM {{checked_records}}
WHERE feed = 'indications' AND reason IS NULL
