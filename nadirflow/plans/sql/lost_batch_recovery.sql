WITH lost AS (
    SELECT m.*, min(attempt_id) AS attempt_id
    FROM {{accepted_readings}} AS m
    JOIN ingest_batches AS a
      ON a.partition_id = m.partition_id AND msg_offset >= start_offset AND msg_offset < end_offset
    GROUP BY ALL
    HAVING count(*) FILTER (outcome = 'ok') = 0
)
SELECT record_id, attempt_id, id, ts_unix, latitude, longitude, altitude_km, velocity_kmh,
       visibility
FROM lost
ANTI JOIN vehicle_positions USING (record_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY broker_ts, partition_id, msg_offset) = 1
