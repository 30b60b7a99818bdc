WITH kept AS (SELECT primaryid FROM {{stream_latest_case}}),
suspects AS (
    SELECT *, count(*) OVER (PARTITION BY ingredient) AS with_ingredient
    FROM (SELECT DISTINCT primaryid, prod_ai AS ingredient
          FROM faers_drugs JOIN kept USING (primaryid)
          WHERE role_cod IN ('PS', 'SS') AND prod_ai IS NOT NULL)
), effects AS (
    SELECT *, count(*) OVER (PARTITION BY reaction) AS with_reaction
    FROM (SELECT DISTINCT primaryid, pt AS reaction
          FROM faers_reactions JOIN kept USING (primaryid)
          WHERE pt IS NOT NULL)
), cells AS (
    SELECT ingredient, reaction, count(*) AS a, with_ingredient - a AS b, with_reaction - a AS c,
           (SELECT count(*) FROM kept) - a - b - c AS d
    FROM suspects JOIN effects USING (primaryid)
    GROUP BY ingredient, reaction, with_ingredient, with_reaction
    HAVING a >= 3
)
SELECT ingredient, reaction, a AS cases, (a / (a + b)) / (nullif(c, 0) / (c + d)) AS prr,
       CASE WHEN least(b, c, d) > 0 THEN a * d / (b * c) END AS ror,
       ror * exp(-1.96::DOUBLE * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ror_lower
FROM cells
