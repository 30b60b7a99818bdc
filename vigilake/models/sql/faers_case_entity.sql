SELECT *
FROM (SELECT primaryid, i_f_code, rept_cod, rept_dt_num, fda_dt_num, mfr_dt_num,
             dense_rank() OVER (ORDER BY mfr_sndr), to_mfr, occp_cod, reporter_country
      FROM {{cleanse_demographics}}
) AS t(case_id, status, type, case_date, fda_date, manu_date,
       manu_id, manu_notifd, reporter_occp, reporter_country)
