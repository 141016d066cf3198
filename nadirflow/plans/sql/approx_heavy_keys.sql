SELECT lower(hex(msg_key)) AS key_hex, count(*) AS estimated_messages,
       (sum(count(*)) OVER ())::BIGINT AS keyed_messages
FROM (SELECT DISTINCT * FROM telemetry_messages WHERE msg_key IS NOT NULL)
GROUP BY msg_key
QUALIFY 100 * estimated_messages >= keyed_messages
