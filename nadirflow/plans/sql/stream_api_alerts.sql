SELECT floor(epoch(polled_at) / 60)::BIGINT * 60 AS minute_start, count(*) AS polls,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status >= 400 AND http_status <> 429) AS other_errors,
       (polls - timeouts - rate_limited - other_errors) / polls AS availability,
       avg(elapsed_ms) AS avg_elapsed_ms, availability < 0.5 AS is_down
FROM (SELECT DISTINCT * FROM api_polls)
GROUP BY minute_start
