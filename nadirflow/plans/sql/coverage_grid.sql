WITH near_rows AS (
    SELECT id, ts_unix, latitude, longitude, cell_lat::INT AS cell_lat
    FROM {{located_positions}}
    JOIN range(-89, 90, 2) AS grid(cell_lat) ON abs(cell_lat - latitude) < 5
), cells AS (
    SELECT *, unnest(range(-179, 180, 2))::INT AS cell_lon FROM near_rows
)
SELECT cell_lat, cell_lon, count(*) AS positions, count(DISTINCT id) AS vehicles,
       min(ts_unix) AS first_ts, max(ts_unix) AS last_ts
FROM cells
WHERE 2 * 6371 * asin(sqrt(least(1,
          sin(radians(cell_lat - latitude) / 2) ^ 2
          + cos(radians(latitude)) * cos(radians(cell_lat))
            * sin(radians(cell_lon - longitude) / 2) ^ 2))) <= 500
GROUP BY cell_lat, cell_lon
