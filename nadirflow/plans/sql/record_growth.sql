WITH windows AS (
    SELECT floor(ts_unix / 300)::BIGINT * 300 AS window_start, count(*) AS records
    FROM vehicle_positions
    GROUP BY window_start
)
SELECT w.window_start, w.records, coalesce(p.records, 0) AS previous_records,
       w.records - previous_records AS record_delta,
       (sum(w.records) OVER (ORDER BY w.window_start))::BIGINT AS total_records
FROM windows AS w
LEFT JOIN windows AS p ON p.window_start = w.window_start - 300
