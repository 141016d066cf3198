WITH checked AS (
    SELECT hour_start,
           id IS NULL AS missing_id,
           (latitude BETWEEN -90 AND 90) IS NOT TRUE AS bad_latitude,
           (longitude BETWEEN -180 AND 180) IS NOT TRUE AS bad_longitude,
           (altitude_km BETWEEN 400 AND 420) IS NOT TRUE AS bad_altitude,
           (velocity_kmh BETWEEN 27000 AND 28500) IS NOT TRUE AS bad_velocity,
           (visibility IN ('daylight', 'eclipsed')) IS NOT TRUE AS unknown_visibility,
           epoch_us(ts_utc) IS DISTINCT FROM ts_unix * 1000000 AS time_mismatch,
           id IS NOT NULL AND record_id > min(record_id) OVER (PARTITION BY id, ts_unix)
               AS duplicate_reading
    FROM {{dated_positions}}
)
SELECT hour_start, rule, count(*) AS checked_rows, count(*) FILTER (broken) AS violations,
       violations / checked_rows AS violation_share
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE hour_start) INTO NAME rule VALUE broken)
GROUP BY hour_start, rule
