WITH total AS (SELECT count(DISTINCT vaers_id) FROM vaers_symptoms),
listed AS MATERIALIZED (
    FROM {{report_symptoms}} QUALIFY count(*) OVER (PARTITION BY symptom) * 500 >= (FROM total)
), twos AS (
    SELECT vaers_id, [a.symptom, b.symptom] AS symptoms
    FROM listed a JOIN listed b USING (vaers_id) WHERE a.symptom < b.symptom
), threes AS (
    SELECT vaers_id, list_append(symptoms, symptom) AS symptoms
    FROM twos JOIN listed USING (vaers_id) WHERE twos.symptoms[2] < symptom
), fours AS (
    SELECT vaers_id, list_append(symptoms, symptom) AS symptoms
    FROM threes JOIN listed USING (vaers_id) WHERE threes.symptoms[3] < symptom
)
SELECT symptoms, len(symptoms) AS set_size, count(*) AS reports, count(*) / (FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY symptoms
HAVING count(*) >= 5 AND count(*) * 500 >= (FROM total)
