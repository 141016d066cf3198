SELECT strftime(make_timestamp(ts_unix * 1000000), '%H:00') AS hour_label,
       count(*) AS record_count, avg(altitude_km) AS avg_altitude, avg(velocity_kmh) AS avg_velocity
FROM vehicle_positions
WHERE ts_unix > 1758120000 - 86400
GROUP BY hour_label
