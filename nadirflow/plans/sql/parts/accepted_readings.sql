-- The storable messages, with the position table's column names.
SELECT id || '_' || ts_unix AS record_id, id, name, ts_unix, latitude, longitude,
       altitude AS altitude_km, velocity AS velocity_kmh, visibility,
       broker_ts, partition_id, msg_offset
FROM {{decoded_messages}}
WHERE reason IS NULL
