-- The columns of each feed, which are those of its staging table.
SELECT split_part(table_name, '_', 2) AS feed, split_part(table_name, '_', 1) AS source,
       ordinal_position AS column_no, column_name, lower(data_type) AS column_type
FROM information_schema.columns
WHERE table_name IN ('vaers_events', 'vaers_symptoms', 'vaers_vaccines', 'faers_demographics',
                     'faers_drugs', 'faers_reactions', 'faers_outcomes', 'faers_indications')
