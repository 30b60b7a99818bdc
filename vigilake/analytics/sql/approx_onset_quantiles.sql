SELECT vax_type, len(delays) AS reports, delays[(reports * 50 + 99) // 100] AS p50,
       delays[(reports * 90 + 99) // 100] AS p90, delays[(reports * 99 + 99) // 100] AS p99
FROM (SELECT vax_type, list_sort(list(onset_date - vax_date)) AS delays
      FROM vaers_events JOIN {{report_types}} USING (vaers_id)
      WHERE onset_date >= vax_date
      GROUP BY ALL)
