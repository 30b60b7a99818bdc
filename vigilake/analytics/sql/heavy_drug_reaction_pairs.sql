SELECT drugname AS drug_name, pt AS reaction, count(*) AS reports
FROM (SELECT DISTINCT primaryid, drugname FROM faers_drugs WHERE drugname IS NOT NULL)
JOIN (SELECT DISTINCT primaryid, pt FROM faers_reactions WHERE pt IS NOT NULL) USING (primaryid)
GROUP BY drugname, pt
QUALIFY reports * 5000 >= sum(reports) OVER ()
