-- The vaccine reports, with their age as the nearest whole year.
SELECT *, round(age_yrs)::BIGINT AS age, year(onset_date) = 2018 AS in_scope FROM vaers_events
