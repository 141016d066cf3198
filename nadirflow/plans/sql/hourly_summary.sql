SELECT id, count(*) AS total_records, count(DISTINCT ts_unix // 3600 % 24) AS active_hours,
       total_records / active_hours AS avg_per_hour
FROM vehicle_positions
WHERE id IS NOT NULL AND ts_unix > 1758120000 - 86400
GROUP BY id
