SELECT * REPLACE (
    CASE recovd WHEN 'Y' THEN true WHEN 'N' THEN false END AS recovd,
    CASE WHEN birth_defect = 'Y' THEN true WHEN birth_defect IS NULL THEN false END AS birth_defect,
    died IS TRUE AS died, l_threat IS TRUE AS l_threat, ofc_visit IS TRUE AS ofc_visit,
    er_visit IS TRUE AS er_visit, er_ed_visit IS TRUE AS er_ed_visit, hospital IS TRUE AS hospital,
    x_stay IS TRUE AS x_stay, disable IS TRUE AS disable)
FROM {{vaers_adverse_event}}
