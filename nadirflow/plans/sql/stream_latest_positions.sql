SELECT id, name, ts_unix, latitude, longitude, altitude_km, velocity_kmh, visibility
FROM {{accepted_readings}}
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ts_unix DESC, broker_ts, partition_id, msg_offset
) = 1
