SELECT partition_id, floor(epoch(broker_ts) / 60)::BIGINT * 60 AS minute_start,
       count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(reason) AS rejected, messages / 60 AS messages_per_second
FROM {{decoded_messages}}
GROUP BY partition_id, minute_start
