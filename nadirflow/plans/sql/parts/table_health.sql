-- The health checks and last-hour metrics of the whole table.
WITH checks AS (
    SELECT count(*) AS total_records, max(ts_unix) AS latest_ts,
           coalesce(1758120000 - latest_ts, 999999) AS age_seconds,
           count(*) FILTER (ts_unix > 1758120000 - 60) AS recent_records,
           recent_records > 0 AS producer_active, age_seconds < 15 AS data_fresh,
           total_records > 0 AS db_healthy,
           producer_active AND data_fresh AND db_healthy AS all_healthy
    FROM vehicle_positions
), last_hour AS (
    SELECT count(*) AS hour_records,
           avg(altitude_km) AS avg_altitude, avg(velocity_kmh) AS avg_velocity,
           coalesce(count(*) / nullif(max(ts_unix) - min(ts_unix), 0), 0) AS records_per_second,
           avg_altitude BETWEEN 400 AND 420 AS altitude_ok,
           avg_velocity BETWEEN 27000 AND 28500 AS velocity_ok
    FROM vehicle_positions
    WHERE ts_unix > 1758120000 - 3600
)
SELECT * FROM checks POSITIONAL JOIN last_hour
