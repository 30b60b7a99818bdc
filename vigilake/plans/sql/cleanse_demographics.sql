SELECT * REPLACE (
    coalesce(mfr_sndr, 'FDA-CTU') AS mfr_sndr,
    if(age < 0, 10, age) AS age,
    if(age_grp = 'A' AND age_cod IN ('HR', 'WK'), 'YR', age_cod) AS age_cod,
    if(age_grp = 'A' AND age_cod = 'DY', 'N', age_grp) AS age_grp,
    if(event_dt_num IN {{mistyped_event_dates}},
       make_date(2018, month(event_dt_num), day(event_dt_num)), event_dt_num) AS event_dt_num)
FROM faers_demographics
