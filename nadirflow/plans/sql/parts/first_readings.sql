-- Each key's first storable message, as a position without its time of storing.
SELECT record_id, id, ts_unix, to_timestamp(ts_unix) AS ts_utc,
       latitude, longitude, altitude_km, velocity_kmh, visibility
FROM {{accepted_readings}}
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY broker_ts, partition_id, msg_offset) = 1
