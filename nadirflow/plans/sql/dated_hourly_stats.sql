SELECT hour_start,
       count(*) AS record_count, avg(altitude_km) AS avg_altitude, avg(velocity_kmh) AS avg_velocity
FROM {{dated_positions}}
WHERE ts_unix > 1758120000 - 86400
GROUP BY hour_start
