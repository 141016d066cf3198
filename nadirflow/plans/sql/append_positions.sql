SELECT * EXCLUDE (ts_utc, ingested_at), 'stored' AS origin
FROM vehicle_positions
UNION ALL
SELECT * EXCLUDE (ts_utc), 'inserted'
FROM {{first_readings}}
ANTI JOIN vehicle_positions USING (record_id)
