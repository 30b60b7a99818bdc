SELECT DISTINCT vaers_id, vax_name, vax_lot, onset_date, died IS TRUE AS died
FROM vaers_vaccines JOIN vaers_events report USING (vaers_id)
WHERE report.died OR l_threat OR hospital OR disable
