SELECT feed, count(record_id) AS records, count(record_id) - count(reason) AS loaded,
       count(reason) AS rejected, count(DISTINCT v[1]) FILTER (reason IS NULL) AS distinct_ids,
       coalesce(sum(width - list_count(v)) FILTER (reason IS NULL), 0)::BIGINT AS null_values
FROM (SELECT DISTINCT feed FROM {{feed_columns}} WHERE source = 'vaers')
LEFT JOIN {{checked_records}} USING (feed)
GROUP BY feed
