-- Each vehicle's all-time statistics.
SELECT id, count(*) AS total_records, min(ts_unix) AS first_record, max(ts_unix) AS last_record,
       min(altitude_km) AS min_alt, max(altitude_km) AS max_alt,
       avg(altitude_km) AS avg_alt, avg(velocity_kmh) AS avg_vel,
       stddev_pop(altitude_km) AS stddev_alt, stddev_pop(velocity_kmh) AS stddev_vel
FROM vehicle_positions
WHERE id IS NOT NULL
GROUP BY id
