WITH steps AS (
    SELECT *, abs(longitude - lag(longitude) OVER track) > 180
                  OR ts_unix - lag(ts_unix) OVER track >= 300 AS breaks
    FROM {{located_positions}}
    WINDOW track AS (PARTITION BY id ORDER BY ts_unix, record_id)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (breaks)
                  OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS segment_no
    FROM steps
)
SELECT id, segment_no, min(ts_unix) AS start_ts, max(ts_unix) AS end_ts, count(*) AS points,
       list(latitude ORDER BY ts_unix, record_id) AS latitudes,
       list(longitude ORDER BY ts_unix, record_id) AS longitudes
FROM numbered
GROUP BY id, segment_no
