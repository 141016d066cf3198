SELECT id, ts_unix AS last_seen_ts, ts_unix + 15 AS raised_ts,
       lead(ts_unix) OVER (PARTITION BY id ORDER BY ts_unix) AS cleared_ts,
       if(cleared_ts IS NULL, 'open', 'cleared') AS alert_state
FROM vehicle_positions
WHERE id IS NOT NULL AND ts_unix <= 1758120000
QUALIFY raised_ts <= coalesce(cleared_ts, 1758120000)
