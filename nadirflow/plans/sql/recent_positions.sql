SELECT (row_number() OVER (ORDER BY ts_unix DESC, record_id DESC) - 1)::INT AS point_index,
       record_id, id, ts_unix, latitude, longitude, altitude_km, velocity_kmh
FROM vehicle_positions
QUALIFY point_index < 100
