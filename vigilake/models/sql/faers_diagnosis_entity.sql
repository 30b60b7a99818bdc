SELECT row_number() OVER () AS diagnosis_id, *
FROM (SELECT admin_id, indi_pt AS diagnosis, case_id, drug_seq
      FROM faers_indications
      LEFT JOIN {{faers_administration_entity}} ON primaryid = case_id AND indi_drug_seq = drug_seq
      ORDER BY ALL NULLS FIRST)
