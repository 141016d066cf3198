-- Each vehicle's latest position.
SELECT *
FROM vehicle_positions
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_unix DESC, record_id DESC) = 1
