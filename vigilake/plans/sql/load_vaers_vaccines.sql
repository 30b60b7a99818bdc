SELECT v[1]::BIGINT AS vaers_id, v[2] AS vax_type, v[3] AS vax_manu, v[4] AS vax_lot,
       v[5] AS vax_dose_series, v[6] AS vax_route, v[7] AS vax_site, v[8] AS vax_name
FROM {{checked_records}}
WHERE feed = 'vaccines' AND reason IS NULL
