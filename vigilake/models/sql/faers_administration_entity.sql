SELECT row_number() OVER () AS admin_id, case_id, drug_id, ingredient_id,
       * EXCLUDE (case_id, drug_id, ingredient_id)
FROM (SELECT primaryid, drug_seq, drug_id, dense_rank() OVER (ORDER BY prod_ai), role_cod, lot_num,
             route, dose_form, dose_freq, dose_amt, dose_unit, cum_dose_chr, cum_dose_unit,
             dechal, rechal, drugname
      FROM {{cleanse_drugs}} LEFT JOIN {{faers_drug_dimension}} ON drugname = drug_name
      ORDER BY ALL NULLS FIRST
) AS t(case_id, drug_seq, drug_id, ingredient_id, drug_role, drug_lot,
       drug_route, dose_form, dose_freq, dose_amt, dose_unit, cum_dose, cum_dose_unit,
       dechal, rechal, drug_name)
