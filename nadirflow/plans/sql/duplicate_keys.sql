SELECT record_id, count(*) AS copies,
       count(DISTINCT (latitude, longitude, altitude_km, velocity_kmh, visibility)) AS versions,
       first(partition_id ORDER BY broker_ts, partition_id, msg_offset) AS kept_partition,
       first(msg_offset ORDER BY broker_ts, partition_id, msg_offset) AS kept_offset,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM {{accepted_readings}}
GROUP BY record_id
HAVING copies > 1
