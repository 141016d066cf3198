SELECT id, hour_start, count(*) AS record_count,
       min(altitude_km) AS min_altitude, max(altitude_km) AS max_altitude,
       avg(altitude_km) AS avg_altitude, avg(velocity_kmh) AS avg_velocity
FROM {{dated_positions}}
WHERE id IS NOT NULL
GROUP BY id, hour_start
