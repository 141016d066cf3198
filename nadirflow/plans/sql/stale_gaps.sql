SELECT id, lag(ts_unix) OVER (PARTITION BY id ORDER BY ts_unix) AS gap_start, ts_unix AS gap_end,
       gap_end - gap_start AS gap_seconds, gap_seconds >= 60 AS went_inactive
FROM vehicle_positions
WHERE id IS NOT NULL
QUALIFY gap_seconds >= 15
