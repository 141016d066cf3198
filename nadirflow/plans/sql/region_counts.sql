SELECT region, count(*) AS positions, count(DISTINCT id) AS vehicles,
       count(*) / sum(count(*)) OVER () AS position_share,
       avg(altitude_km) AS avg_altitude, max(ts_unix) AS last_ts
FROM vehicle_positions
JOIN {{position_regions}} USING (record_id)
GROUP BY region
