-- The repaired drug reports, with their age in completed years.
SELECT *,
       floor(map {'DEC': age::DOUBLE * 10, 'YR': age::DOUBLE, 'MON': age / 12,
                  'WK': age / 52.14::DOUBLE, 'DY': age / 365, 'HR': age / 24 / 365}[age_cod]
       )::BIGINT AS age_yrs,
       age IS NULL OR age_yrs IS NOT NULL AS convertible,
       occr_country = 'US' AND year(event_dt_num) = 2018 AS in_scope
FROM {{cleanse_demographics}}
