WITH vehicles AS (
    SELECT id FROM vehicle_positions WHERE id IS NOT NULL
    UNION
    SELECT vehicle_id FROM api_polls
)
SELECT id, count(record_id) AS total_records, max(ts_unix) AS latest_ts,
       coalesce(1758120000 - latest_ts, 999999) AS age_seconds,
       count(*) FILTER (ts_unix > 1758120000 - 60) AS recent_records,
       recent_records > 0 AS producer_active, age_seconds < 15 AS data_fresh,
       age_seconds < 0 AS clock_skew,
       producer_active AND data_fresh AND total_records > 0 AS all_healthy
FROM vehicles
LEFT JOIN vehicle_positions USING (id)
GROUP BY id
