WITH strata AS (
    SELECT vaers_id,
           (if(sex IN ('F', 'M'), sex, ''), age_yrs < 2, age_yrs < 18, age_yrs < 65)::VARCHAR
               AS stratum
    FROM vaers_events
), typed AS (FROM strata JOIN {{report_types}} USING (vaers_id)),
listed AS (FROM strata JOIN {{report_symptoms}} USING (vaers_id)),
paired AS (FROM typed JOIN listed USING (vaers_id, stratum)),
cells AS (
    -- A stratum that lacks the type or the symptom adds nothing to any of the sums.
    SELECT vax_type, symptom, n, coalesce(together, 0) AS a, with_type - a AS b,
           with_symptom - a AS c, n - a - b - c AS d
    FROM (SELECT vax_type, symptom FROM paired GROUP BY ALL HAVING count(*) >= 3)
    JOIN (SELECT vax_type, stratum, count(*) AS with_type FROM typed GROUP BY ALL) USING (vax_type)
    JOIN (SELECT symptom, stratum, count(*) AS with_symptom FROM listed GROUP BY ALL)
    USING (symptom, stratum)
    JOIN (SELECT stratum, count(*) AS n FROM strata GROUP BY ALL) USING (stratum)
    LEFT JOIN (SELECT vax_type, symptom, stratum, count(*) AS together FROM paired GROUP BY ALL)
    USING (vax_type, symptom, stratum)
)
SELECT vax_type, symptom, sum(a)::BIGINT AS reports, sum((a + b) * (a + c) / n) AS expected,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM cells
GROUP BY ALL
