WITH delays AS (
    SELECT floor(epoch(ingested_at) / 3600)::BIGINT * 3600 AS hour_start,
           floor(epoch(ingested_at))::BIGINT - ts_unix AS delay
    FROM vehicle_positions
    WHERE ingested_at IS NOT NULL
)
SELECT hour_start, count(*) AS records,
       list(delay ORDER BY delay)[(50 * records + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(95 * records + 99) // 100] AS p95_seconds,
       list(delay ORDER BY delay)[(99 * records + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds, count(*) FILTER (delay >= 15) AS stale_on_arrival,
       count(*) FILTER (delay < 0) AS skewed_records
FROM delays
GROUP BY hour_start
