SELECT partition_id,
       lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       lag(broker_ts) OVER log AS before_ts, broker_ts AS after_ts
FROM telemetry_messages
WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
