WITH runs AS (
    SELECT partition_id, run_id, min(started_at) AS first_at, max(started_at) AS last_at,
           count(*) AS attempts,
           count(*) FILTER (outcome IS DISTINCT FROM 'ok') AS failed_attempts,
           first(start_offset ORDER BY started_at, attempt_id) AS first_offset,
           coalesce(max(end_offset) FILTER (outcome = 'ok'), first_offset) AS reached_offset
    FROM (SELECT DISTINCT * FROM ingest_batches)
    GROUP BY partition_id, run_id
)
SELECT partition_id, run_id, first_at AS started_at, attempts, failed_attempts,
       first_offset, reached_offset,
       (epoch_us(first_at) - epoch_us(lag(last_at) OVER earlier)) / 1e6 AS pause_seconds,
       first_offset - lag(reached_offset) OVER earlier AS offset_jump
FROM runs
WINDOW earlier AS (PARTITION BY partition_id ORDER BY first_at, run_id)
