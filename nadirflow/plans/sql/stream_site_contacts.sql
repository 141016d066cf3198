SELECT site_id, floor(ts_unix / 300)::BIGINT * 300 AS window_start, count(*) AS contacts,
       count(DISTINCT id) AS vehicles, round(min(km), 3) AS closest_km
FROM {{site_distances}}
WHERE km <= 500
GROUP BY site_id, window_start
