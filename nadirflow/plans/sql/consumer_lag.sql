WITH checks AS (
    SELECT partition_id, unnest(range(1758120000, 1758120000 - 86400, -300)) AS check_ts
    FROM (SELECT DISTINCT partition_id FROM telemetry_messages)
), commits AS (
    SELECT c.partition_id, check_ts, max(end_offset) AS committed_offset
    FROM checks AS c
    LEFT JOIN (SELECT * FROM ingest_batches WHERE outcome = 'ok') AS a
      ON a.partition_id = c.partition_id AND epoch_us(started_at) <= check_ts * 1000000
    GROUP BY ALL
), arrived AS (
    SELECT c.*, msg_offset, broker_ts,
           msg_offset >= coalesce(committed_offset, msg_offset) AS waiting
    FROM commits AS c
    LEFT JOIN (SELECT DISTINCT partition_id, msg_offset, broker_ts FROM telemetry_messages) AS m
      ON m.partition_id = c.partition_id AND epoch_us(broker_ts) <= check_ts * 1000000
)
SELECT partition_id, check_ts, max(msg_offset) + 1 AS log_end_offset, committed_offset,
       count(*) FILTER (waiting) AS lag_messages, min(broker_ts) FILTER (waiting) AS oldest_waiting
FROM arrived
GROUP BY ALL
