WITH steps AS (
    SELECT *, row_number() OVER track AS place, lag(latitude) OVER track AS south,
           ts_unix - lag(ts_unix) OVER track AS step
    FROM {{located_positions}}
    WINDOW track AS (PARTITION BY id ORDER BY ts_unix, record_id)
), crossings AS (
    SELECT id, place, ts_unix, ts_unix - step * latitude / (latitude - south) AS crossed,
           row_number() OVER (PARTITION BY id ORDER BY place) AS crossing_no
    FROM steps
    WHERE latitude >= 0 AND south < 0 AND step < 300 AND latitude - south <= 1e-1 * step
)
SELECT a.id, a.ts_unix AS start_ts, b.ts_unix AS end_ts,
       (b.crossed - a.crossed) / 60 AS period_minutes, b.place - a.place AS points,
       min(s.altitude_km) FILTER (s.place < b.place) AS min_altitude,
       max(s.altitude_km) FILTER (s.place < b.place) AS max_altitude
FROM crossings AS a
JOIN crossings AS b ON b.id = a.id AND b.crossing_no = a.crossing_no + 1
JOIN steps AS s ON s.id = a.id AND s.place BETWEEN a.place AND b.place
GROUP BY ALL
HAVING max(s.step) < 300
