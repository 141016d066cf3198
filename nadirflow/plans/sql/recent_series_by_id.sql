SELECT id, (row_number() OVER newest - 1)::INT AS point_index,
       record_id, ts_unix, latitude, longitude, altitude_km, velocity_kmh
FROM vehicle_positions
WHERE id IS NOT NULL
WINDOW newest AS (PARTITION BY id ORDER BY ts_unix DESC, record_id DESC)
QUALIFY point_index < 100
