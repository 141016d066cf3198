WITH observed AS (
    SELECT *
    FROM vehicle_positions
    WHERE id IS NOT NULL AND ts_unix BETWEEN 1758120000 - 3599 AND 1758120000
    QUALIFY row_number() OVER (PARTITION BY id, ts_unix ORDER BY record_id) = 1
), grid AS (
    SELECT id, unnest(range(1758120000 - 3599, 1758120001)) AS ts_unix
    FROM (SELECT DISTINCT id FROM observed)
), joined AS (
    SELECT *, record_id IS NOT NULL AS seen, ts_unix % 5520 / 5520 AS phase
    FROM grid
    LEFT JOIN observed USING (id, ts_unix)
)
SELECT id, ts_unix, if(seen, 'real', 'model') AS source,
       if(seen, latitude, round(51.6 * sin(2 * pi() * phase), 6)) AS latitude,
       if(seen, longitude, round(360 * phase - 180, 6)) AS longitude,
       if(seen, altitude_km, round(408 + 1.5 * sin(4 * pi() * phase), 2)) AS altitude_km,
       if(seen, velocity_kmh, round(27600 + 20 * cos(4 * pi() * phase), 2)) AS velocity_kmh
FROM joined
