SELECT count(*) AS total_records, count(DISTINCT ts_unix // 3600 % 24) AS active_hours,
       total_records / nullif(active_hours, 0) AS avg_per_hour
FROM vehicle_positions
WHERE ts_unix > 1758120000 - 86400
