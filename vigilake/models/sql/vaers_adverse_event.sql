SELECT vaers_id, onset_date, recovd, died, datedied, l_threat, ofc_visit, er_visit, er_ed_visit,
       hospital, hospdays, x_stay, disable, birth_defect, other_meds, cur_ill, history, prior_vax
FROM vaers_events
