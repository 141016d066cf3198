WITH kinds AS (
    SELECT id, event_date,
           CASE WHEN abs(latitude - 51.6 * sin(2 * pi() * phase)) <= 1e-6
                     AND abs(longitude - (360 * phase - 180)) <= 1e-6 THEN 'model'
                WHEN altitude_km = 408 AND velocity_kmh = 27600 THEN 'placeholder'
                ELSE 'measured'
           END AS kind
    FROM {{dated_positions}}
    WHERE id IS NOT NULL
)
SELECT id, event_date, count(*) AS records,
       count(*) FILTER (kind = 'model') AS model_rows,
       count(*) FILTER (kind = 'placeholder') AS placeholder_rows,
       count(*) FILTER (kind = 'measured') AS measured_rows,
       model_rows / records AS model_share
FROM kinds
GROUP BY id, event_date
