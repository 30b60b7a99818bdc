SELECT illness, count(*) AS reports, count(*) FILTER (died) AS deaths,
       count(*) FILTER (hospital) AS hospitalizations, deaths / reports AS death_share
FROM (SELECT DISTINCT vaers_id, died, hospital,
             lower(trim(unnest(regexp_split_to_array(cur_ill, '[,;\r\n]')), ' ')) AS illness
      FROM vaers_events)
WHERE illness NOT IN ('', 'none', 'unknown', 'n/a')
GROUP BY illness
