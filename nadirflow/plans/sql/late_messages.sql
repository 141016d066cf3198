WITH arrivals AS (
    SELECT id, greatest(max(ts_unix) OVER earlier - ts_unix, 0) AS lateness
    FROM {{accepted_readings}}
    WINDOW earlier AS (PARTITION BY id ORDER BY broker_ts, partition_id, msg_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, count(*) AS messages, count(*) FILTER (lateness > 0) AS late_messages,
       count(*) FILTER (lateness >= 15) AS stale_messages, max(lateness) AS max_lateness_seconds
FROM arrivals
GROUP BY id
