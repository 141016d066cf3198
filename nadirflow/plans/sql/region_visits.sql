WITH steps AS (
    SELECT *, region = lag(region) OVER track AND ts_unix - lag(ts_unix) OVER track < 300 AS stays
    FROM {{located_positions}}
    JOIN {{position_regions}} USING (record_id)
    WINDOW track AS (PARTITION BY id ORDER BY ts_unix, record_id)
), numbered AS (
    SELECT *, count(*) FILTER (stays IS NOT TRUE)
                  OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS visit_no
    FROM steps
), visits AS (
    SELECT id, visit_no, region, min(ts_unix) AS enter_ts, max(ts_unix) AS exit_ts,
           count(*) AS points
    FROM numbered
    GROUP BY ALL
)
SELECT *, if(lead(enter_ts) OVER trip - exit_ts < 300, lead(region) OVER trip, NULL) AS next_region
FROM visits
WINDOW trip AS (PARTITION BY id ORDER BY visit_no)
