SELECT id, record_id, latitude, longitude, altitude_km, velocity_kmh,
       coalesce(visibility, 'unknown') AS visibility, region, s.* EXCLUDE (id),
       (last_record - first_record) / 60 AS uptime_min,
       uptime_min / 92.68 AS orbits_completed,
       orbits_completed * 40075 AS ground_track_km,
       if(stddev_alt < 1, 'Stable', 'Variable') AS alt_stability,
       if(stddev_vel < 50, 'Stable', 'Variable') AS vel_stability
FROM {{latest_positions}}
JOIN {{position_regions}} USING (record_id)
JOIN {{vehicle_statistics}} AS s USING (id)
