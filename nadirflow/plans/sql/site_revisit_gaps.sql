WITH passes AS {{passes}},
crowds AS (
    SELECT a.site_id, count(*) AS in_view
    FROM passes AS a
    JOIN passes AS b ON a.site_id = b.site_id AND a.start_ts BETWEEN b.start_ts AND b.end_ts
    GROUP BY a.site_id, a.id, a.start_ts
), waits AS (
    SELECT *, start_ts - max(end_ts) OVER (
                  PARTITION BY site_id ORDER BY start_ts, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wait
    FROM passes
)
SELECT site_id, count(id) AS passes, count(id) FILTER (coalesce(wait, 1) > 0) AS windows,
       coalesce(max(end_ts) - min(start_ts) - sum(greatest(wait, 0)), 0)::BIGINT AS covered_seconds,
       (SELECT coalesce(max(in_view), 0) FROM crowds WHERE crowds.site_id = s.site_id)
           AS peak_vehicles,
       max(wait) FILTER (wait > 0) AS longest_wait_seconds
FROM ground_sites AS s
LEFT JOIN waits USING (site_id)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY site_id
