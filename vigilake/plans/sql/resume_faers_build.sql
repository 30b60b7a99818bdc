WITH faers_demographics AS MATERIALIZED {{load_faers_demographics}},
faers_drugs AS MATERIALIZED {{load_faers_drugs}},
faers_reactions AS MATERIALIZED {{load_faers_reactions}},
faers_outcomes AS MATERIALIZED {{load_faers_outcomes}},
faers_indications AS MATERIALIZED {{load_faers_indications}}
SELECT case_id, count(*) AS administrations, count(DISTINCT drug_name) AS drug_names,
       coalesce(diagnosis.n, 0) AS diagnoses, coalesce(reaction.n, 0) AS reactions,
       coalesce(event.n, 0) AS adverse_events
FROM {{faers_administration_entity}}
LEFT JOIN (SELECT case_id, count(*) AS n FROM {{faers_diagnosis_entity}} GROUP BY ALL) diagnosis
USING (case_id)
LEFT JOIN (SELECT case_id, count(*) AS n FROM {{faers_reaction_entity}} GROUP BY ALL) reaction
USING (case_id)
LEFT JOIN (SELECT case_id, count(*) AS n FROM {{faers_adverse_event_entity}} GROUP BY ALL) event
USING (case_id)
WHERE case_id IS NOT NULL
GROUP BY case_id, diagnosis.n, reaction.n, event.n
