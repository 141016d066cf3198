WITH windows AS (
    SELECT *, 300 * (ceil(ts_unix / 300)::BIGINT + unnest(range(12))) AS window_end
    FROM vehicle_positions
    WHERE id IS NOT NULL
)
SELECT id, window_end, count(*) AS records,
       avg(altitude_km) AS avg_altitude, avg(velocity_kmh) AS avg_velocity,
       coalesce(records / nullif(max(ts_unix) - min(ts_unix), 0), 0) AS records_per_second,
       avg_altitude BETWEEN 400 AND 420 AS altitude_ok,
       avg_velocity BETWEEN 27000 AND 28500 AS velocity_ok
FROM windows
GROUP BY id, window_end
