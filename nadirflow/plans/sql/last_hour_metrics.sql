SELECT id, count(*) AS total_records, avg(altitude_km) AS avg_altitude,
       min(altitude_km) AS min_altitude, max(altitude_km) AS max_altitude,
       avg(velocity_kmh) AS avg_velocity, max(ts_unix) - min(ts_unix) AS duration_seconds,
       if(duration_seconds = 0, 0, total_records / duration_seconds) AS records_per_second,
       avg_altitude BETWEEN 400 AND 420 AS altitude_ok,
       avg_velocity BETWEEN 27000 AND 28500 AS velocity_ok
FROM vehicle_positions
WHERE id IS NOT NULL AND ts_unix > 1758120000 - 3600
GROUP BY id
