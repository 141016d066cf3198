WITH checks AS (
    SELECT id, unnest(range(1758120000, 1758120000 - 86400, -300)) AS check_ts
    FROM (SELECT DISTINCT id FROM vehicle_positions WHERE id IS NOT NULL)
)
SELECT c.id, check_ts, count(record_id) AS total_records,
       coalesce(check_ts - max(ts_unix), 999999) AS age_seconds,
       count(*) FILTER (ts_unix > check_ts - 60) AS recent_records,
       recent_records > 0 AS producer_active, age_seconds < 15 AS data_fresh
FROM checks AS c
LEFT JOIN vehicle_positions AS p
  ON p.id = c.id AND coalesce(epoch_us(ingested_at), ts_unix * 1000000) <= check_ts * 1000000
GROUP BY c.id, check_ts
