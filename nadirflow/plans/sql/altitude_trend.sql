WITH measured AS (
    SELECT id, ts_unix, altitude_km AS y, (ts_unix - 1758120000) / 86400 AS x
    FROM {{dated_positions}}
    WHERE id IS NOT NULL AND altitude_km IS NOT NULL
      AND (altitude_km = 408 AND velocity_kmh = 27600) IS NOT TRUE
      AND (abs(longitude - (360 * phase - 180)) <= 1e-6) IS NOT TRUE
), lines AS (
    SELECT id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS level
    FROM measured
    GROUP BY id
    HAVING count(*) >= 10 AND max(ts_unix) - min(ts_unix) >= 5520
)
SELECT id, count(*) AS points, round(slope, 6) AS slope_km_per_day, round(level, 6) AS altitude_now,
       round(level + 7 * slope, 6) AS altitude_in_week,
       round(sqrt(avg((y - level - slope * x) ^ 2)), 6) AS rmse_km
FROM measured
JOIN lines USING (id)
GROUP BY id, slope, level
