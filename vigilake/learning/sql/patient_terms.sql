-- Each vaccine report's outcome, and the terms of death_odds_model that describe its patient.
SELECT vaers_id, died, true AS intercept, sex = 'M' AS male, age_yrs < 2 AS infant,
       age_yrs >= 65 AS elderly, age_yrs IS NULL AS age_unknown,
       lower(trim(cur_ill, ' ')) NOT IN ('', 'none', 'unknown', 'n/a') AS ill
FROM vaers_events
