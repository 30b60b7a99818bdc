SELECT date, coalesce(drugs.n, 0) AS drug_cases, coalesce(vaccines.n, 0) AS vaccine_cases,
       avg(drug_cases) OVER week AS drug_mean_7d, avg(vaccine_cases) OVER week AS vaccine_mean_7d
FROM (SELECT DATE '2018-01-01' + range::INTEGER AS date FROM range(365))
LEFT JOIN (SELECT event_dt_num AS date, count(*) AS n FROM {{drug_reports}}
           WHERE in_scope AND event_dt >= 10000000 GROUP BY ALL) drugs USING (date)
LEFT JOIN (SELECT onset_date AS date, count(*) AS n FROM vaers_events GROUP BY ALL) vaccines
USING (date)
WINDOW week AS (ORDER BY date ROWS 6 PRECEDING)
ORDER BY date
