SELECT event_date, count(*) AS rows_before,
       count(*) FILTER (ts_unix < 1758120000 - 86400) AS rows_deleted,
       rows_before - rows_deleted AS rows_kept,
       min(ts_unix) FILTER (ts_unix >= 1758120000 - 86400) AS oldest_kept_ts
FROM {{dated_positions}}
GROUP BY event_date
