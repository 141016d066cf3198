WITH residuals AS (
    SELECT record_id, 'altitude' AS metric, id, ts_unix, altitude_km AS observed,
           observed - round(408 + 1.5 * sin(4 * pi() * phase), 2) AS residual
    FROM {{dated_positions}}
    UNION ALL
    SELECT record_id, 'velocity', id, ts_unix, velocity_kmh,
           velocity_kmh - round(27600 + 20 * cos(4 * pi() * phase), 2)
    FROM {{dated_positions}}
)
SELECT *, round((residual - avg(residual) OVER own) / stddev_pop(residual) OVER own, 6) AS z_score
FROM residuals
WHERE id IS NOT NULL
WINDOW own AS (PARTITION BY id, metric)
QUALIFY stddev_pop(residual) OVER own >= 1e-6 AND abs(z_score) > 3
