WITH steps AS (
    SELECT *, longitude - lag(longitude) OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS step
    FROM vehicle_positions
    WHERE id IS NOT NULL
)
SELECT id, count(*) AS records, count(*) FILTER (abs(step) > 180) AS crossings,
       if(records < 10 OR crossings = 0, 92.68, (max(ts_unix) - min(ts_unix)) / 60)
           AS period_minutes
FROM steps
GROUP BY id
