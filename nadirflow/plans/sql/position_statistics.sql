SELECT count(*) AS total_records, min(altitude_km) AS min_alt, max(altitude_km) AS max_alt,
       avg(altitude_km) AS avg_alt, avg(velocity_kmh) AS avg_vel,
       stddev_pop(altitude_km) AS stddev_alt, stddev_pop(velocity_kmh) AS stddev_vel,
       min(ts_unix) AS first_record, max(ts_unix) AS last_record,
       (last_record - first_record) / 60 AS uptime_min,
       uptime_min / 92.68 AS orbits_completed,
       orbits_completed * 40075 AS ground_track_km,
       if(stddev_alt < 1, 'Stable', 'Variable') AS alt_stability,
       if(stddev_vel < 50, 'Stable', 'Variable') AS vel_stability
FROM vehicle_positions
