WITH names AS (
    SELECT trim(translate(drugname, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                ' .') AS drug_name,
           count(*) AS row_count
    FROM faers_drugs
    GROUP BY drug_name HAVING drug_name <> ''
), cuts AS (
    -- Two names are one edit apart if they are equal around a gap of at most one code point.
    SELECT drug_name, row_count, left(drug_name, cut) AS head,
           substr(drug_name, cut + unnest([1, 2])) AS tail
    FROM (SELECT *, unnest(range(length(drug_name) + 1)) AS cut
          FROM names WHERE length(drug_name) >= 6)
), near AS (
    SELECT a.drug_name, a.row_count, b.drug_name AS other, b.row_count AS other_count
    FROM cuts a JOIN cuts b USING (head, tail)
    UNION
    SELECT drug_name, row_count, drug_name, row_count FROM names
)
SELECT drug_name, row_count, count(*) - 1 AS neighbours,
       first(other ORDER BY other_count DESC, other) AS preferred_name
FROM near
GROUP BY ALL
