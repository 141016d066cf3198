SELECT id, count(*) AS messages,
       count(*) FILTER (msg_key IS NULL) AS missing_keys,
       count(*) FILTER (msg_key <> encode(id::VARCHAR)) AS wrong_keys,
       count(DISTINCT partition_id) AS partitions
FROM {{decoded_messages}}
WHERE reason IS NULL
GROUP BY id
