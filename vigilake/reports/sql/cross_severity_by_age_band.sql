SELECT *, death_share / nullif(max(death_share) FILTER (age_band = 'adult')
                               OVER (PARTITION BY product_kind), 0) AS death_ratio
FROM (SELECT product_kind,
             CASE WHEN age_yrs >= 65 THEN 'elderly' WHEN age_yrs >= 18 THEN 'adult'
                  WHEN age_yrs >= 2 THEN 'child' WHEN age_yrs < 2 THEN 'infant'
                  ELSE 'unknown' END AS age_band,
             count(*) AS cases, count(*) FILTER (died) AS deaths,
             count(*) FILTER (hospitalized) AS hospitalizations, deaths / cases AS death_share
      FROM {{unified_cases}}
      GROUP BY 1, 2)
