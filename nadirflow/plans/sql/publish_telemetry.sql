SELECT poll_id, id::VARCHAR AS msg_key, * EXCLUDE (poll_id, polled_at)
FROM {{published_polls}}
