WITH steps AS (
    SELECT *, ts_unix - lag(ts_unix) OVER track AS step_seconds,
           sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
               + cos(radians(lag(latitude) OVER track)) * cos(radians(latitude))
                 * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2 AS haversine
    FROM {{located_positions}}
    WINDOW track AS (PARTITION BY id ORDER BY ts_unix, record_id)
)
SELECT record_id, id, ts_unix, step_seconds,
       2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS step_km,
       3600 * step_km / nullif(step_seconds, 0) AS ground_speed_kmh
FROM steps
