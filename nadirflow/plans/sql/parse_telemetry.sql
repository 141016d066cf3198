SELECT partition_id, msg_offset, is_object, name, id, latitude, longitude, altitude, velocity,
       ts_unix, visibility
FROM {{decoded_messages}}
