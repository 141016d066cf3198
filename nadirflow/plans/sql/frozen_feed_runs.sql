WITH steps AS (
    SELECT *, latitude <> lag(latitude) OVER track OR longitude <> lag(longitude) OVER track AS moved
    FROM vehicle_positions
    WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW track AS (PARTITION BY id ORDER BY ts_unix, record_id)
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS run
    FROM steps
)
SELECT first(record_id ORDER BY ts_unix, record_id) AS first_record_id, id,
       min(ts_unix) AS start_ts, max(ts_unix) AS end_ts, count(*) AS points, latitude, longitude
FROM numbered
GROUP BY id, run, latitude, longitude
HAVING count(DISTINCT ts_unix) >= 3
