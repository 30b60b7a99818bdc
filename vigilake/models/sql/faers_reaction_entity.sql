SELECT row_number() OVER () AS reaction_id, *
FROM (SELECT report.primaryid, pt, drug_rec_act
      FROM faers_reactions LEFT JOIN faers_demographics report USING (primaryid)
      ORDER BY ALL NULLS FIRST
) AS t(case_id, reaction, recur_reaction)
