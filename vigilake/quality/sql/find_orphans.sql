WITH orphans(child_table, parent_table, report_id) AS (
    SELECT child, 'vaers_events', vaers_id
    FROM (SELECT 'vaers_symptoms' AS child, vaers_id FROM vaers_symptoms
          UNION ALL SELECT 'vaers_vaccines', vaers_id FROM vaers_vaccines)
    ANTI JOIN vaers_events USING (vaers_id)
    UNION ALL
    SELECT child, 'faers_demographics', primaryid
    FROM (SELECT 'faers_drugs' AS child, primaryid FROM faers_drugs
          UNION ALL SELECT 'faers_reactions', primaryid FROM faers_reactions
          UNION ALL SELECT 'faers_outcomes', primaryid FROM faers_outcomes
          UNION ALL SELECT 'faers_indications', primaryid FROM faers_indications)
    ANTI JOIN faers_demographics USING (primaryid)
    UNION ALL
    SELECT 'faers_indications', 'faers_drugs', primaryid
    FROM faers_indications i
    ANTI JOIN faers_drugs d ON i.primaryid = d.primaryid AND indi_drug_seq = drug_seq
)
SELECT *, count(*) AS orphan_rows FROM orphans GROUP BY ALL
