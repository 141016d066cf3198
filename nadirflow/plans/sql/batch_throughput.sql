WITH attempts AS (
    SELECT *, outcome IS NOT DISTINCT FROM 'ok' AS ok,
           row_number() OVER (
               PARTITION BY partition_id, batch_no ORDER BY started_at, attempt_id
           ) AS place
    FROM (SELECT DISTINCT * FROM ingest_batches)
), hours AS (
    SELECT partition_id, floor(epoch(started_at) / 3600)::BIGINT * 3600 AS hour_start,
           count(*) AS attempts, count(*) FILTER (ok) AS ok_attempts,
           count(*) FILTER (NOT ok) AS failed_attempts, count(*) FILTER (place > 1) AS retries,
           count(*) FILTER (duration_ms > 2000) AS slow_attempts,
           coalesce(sum(end_offset - start_offset) FILTER (ok), 0)::BIGINT AS offsets_read,
           coalesce(sum(rows_written) FILTER (ok), 0)::BIGINT AS rows_written,
           coalesce(sum(duration_ms) FILTER (ok), 0)::BIGINT AS busy_ms
    FROM attempts
    GROUP BY ALL
)
SELECT *, 1000 * rows_written / nullif(busy_ms, 0) AS rows_per_second FROM hours
