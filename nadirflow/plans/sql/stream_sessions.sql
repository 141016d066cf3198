WITH steps AS (
    SELECT *, ts_unix - lag(ts_unix) OVER (PARTITION BY id ORDER BY ts_unix) AS step
    FROM {{first_readings}}
), numbered AS (
    SELECT *, count(*) FILTER (step >= 15) OVER (PARTITION BY id ORDER BY ts_unix) AS run FROM steps
)
SELECT id, min(ts_unix) AS session_start, max(ts_unix) AS session_end, count(*) AS readings
FROM numbered
GROUP BY id, run
