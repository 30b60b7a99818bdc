-- The true counts behind the estimates of approx_cases_by_ingredient.
SELECT ingredient, receipt_quarter, count(DISTINCT caseid) AS cases
FROM (SELECT prod_ai AS ingredient, report.caseid,
             unnest(['all', coalesce(year(fda_dt_num) || 'Q' || quarter(fda_dt_num), 'unknown')])
                 AS receipt_quarter
      FROM faers_demographics report JOIN {{cleanse_drugs}} USING (primaryid))
GROUP BY ALL
