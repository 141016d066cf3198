SELECT partition_id, msg_offset, broker_ts, reason,
       coalesce(octet_length(msg_value), 0) AS value_bytes
FROM {{decoded_messages}}
WHERE reason IS NOT NULL
