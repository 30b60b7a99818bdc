SELECT feed, record_id, file_name, record_no, reason, field_count,
       if(reason = 'bad_value', bad[1], NULL) AS bad_column,
       if(reason = 'bad_value', bad[2], NULL) AS bad_text
FROM {{checked_records}}
WHERE reason IS NOT NULL
