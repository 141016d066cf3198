SELECT DISTINCT partition_id, msg_offset,
       make_timestamp(epoch_us(broker_ts))::DATE AS landing_date, broker_ts,
       lower(hex(msg_key)) AS key_hex, octet_length(msg_value) AS value_bytes,
       sha256(msg_value) AS value_sha256
FROM telemetry_messages
