-- Runs of contacts between a vehicle and a site.
WITH contacts AS (
    SELECT *, ts_unix - lag(ts_unix) OVER (PARTITION BY id, site_id ORDER BY ts_unix) AS step
    FROM {{site_distances}}
    WHERE km <= 500
), numbered AS (
    SELECT *, count(*) FILTER (step >= 300) OVER (PARTITION BY id, site_id ORDER BY ts_unix) AS run
    FROM contacts
)
SELECT id, site_id, min(ts_unix) AS start_ts, max(ts_unix) AS end_ts, count(*) AS points,
       min(round(km, 3)) AS closest_km,
       first(ts_unix ORDER BY round(km, 3), ts_unix) AS closest_ts
FROM numbered
GROUP BY id, site_id, run
