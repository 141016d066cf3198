SELECT poll_id, p.id AS vehicle_id, p.ts_unix AS expected_ts,
       count(broker_ts) > 0 AS delivered, min(broker_ts) AS delivered_at
FROM {{published_polls}} AS p
LEFT JOIN {{accepted_readings}} AS m
  ON m.id = p.id AND m.ts_unix = p.ts_unix
 AND epoch_us(broker_ts) BETWEEN epoch_us(polled_at) AND epoch_us(polled_at) + 60000000
GROUP BY ALL
