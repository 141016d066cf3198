WITH log AS (
    SELECT *, count(*) FILTER (outcome = 'ok') OVER polls AS successes,
           lead(polled_at) OVER polls AS next_polled_at
    FROM {{answered_polls}}
    WINDOW polls AS (PARTITION BY vehicle_id ORDER BY polled_at, poll_id)
)
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, vehicle_id,
       min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS failures,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       last(next_polled_at ORDER BY polled_at, poll_id) AS recovered_at
FROM log
WHERE outcome <> 'ok'
GROUP BY vehicle_id, successes
