WITH observed AS (
    SELECT DISTINCT vaers_id, died IS TRUE AS died,
           unnest(['state', 'sex', 'age_decade', 'vax_type', 'vax_manu', 'vax_route'])
               AS attribute_name,
           unnest([state, sex, floor(age_yrs / 10)::BIGINT::VARCHAR, vax_type, vax_manu, vax_route])
               AS level
    FROM vaers_events LEFT JOIN vaers_vaccines USING (vaers_id)
), cells AS (
    SELECT *, n * sum(dead) OVER attribute / sum(n) OVER attribute AS expected
    FROM (SELECT attribute_name, level, count(*) AS n, count(*) FILTER (died) AS dead
          FROM observed WHERE level IS NOT NULL GROUP BY ALL)
    WINDOW attribute AS (PARTITION BY attribute_name)
)
SELECT attribute_name, sum(n)::BIGINT AS observations, sum(dead)::BIGINT AS deaths,
       count(*) AS levels,
       CASE WHEN levels > 1 AND deaths > 0 AND deaths < observations
            THEN sum((dead - expected) ** 2 / expected
                     + ((n - dead) - (n - expected)) ** 2 / (n - expected)) END AS chi_square,
       sqrt(chi_square / observations) AS cramers_v
FROM cells
GROUP BY attribute_name
