WITH gaps AS (
    SELECT id, lag(ts_unix) OVER (PARTITION BY id ORDER BY ts_unix) AS gap_start, ts_unix AS gap_end
    FROM vehicle_positions
    WHERE id IS NOT NULL
    QUALIFY gap_end - gap_start >= 15
), fates AS (
    SELECT m.partition_id, msg_offset, id, ts_unix,
           count(attempt_id) AS attempts, count(*) FILTER (outcome = 'ok') AS successes
    FROM {{accepted_readings}} AS m
    LEFT JOIN ingest_batches AS a
      ON a.partition_id = m.partition_id AND msg_offset >= start_offset AND msg_offset < end_offset
    GROUP BY ALL
), polled AS (
    SELECT g.*, count(DISTINCT poll_id) AS polls
    FROM gaps AS g
    LEFT JOIN api_polls
      ON vehicle_id = id
     AND floor(epoch(polled_at)) > gap_start AND floor(epoch(polled_at)) < gap_end
    GROUP BY ALL
)
SELECT g.*, count(f.id) AS messages,
       count(*) FILTER (attempts = 0) AS unread_messages,
       count(*) FILTER (attempts > 0 AND successes = 0) AS failed_messages,
       CASE WHEN failed_messages > 0 THEN 'write_failed'
            WHEN unread_messages > 0 THEN 'not_consumed'
            WHEN messages > 0 THEN 'not_stored'
            WHEN polls > 0 THEN 'not_published'
            ELSE 'no_trace'
       END AS cause
FROM polled AS g
LEFT JOIN fates AS f ON f.id = g.id AND ts_unix > gap_start AND ts_unix < gap_end
GROUP BY g.id, gap_start, gap_end, polls
