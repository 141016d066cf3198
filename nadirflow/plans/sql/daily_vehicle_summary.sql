WITH steps AS (
    SELECT *, ts_unix - lag(ts_unix) OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS gap
    FROM {{dated_positions}}
    JOIN {{position_regions}} USING (record_id)
    WHERE id IS NOT NULL
)
SELECT id, event_date, count(*) AS records, avg(altitude_km) AS avg_altitude,
       count(*) FILTER (visibility = 'daylight') / records AS daylight_share,
       count(DISTINCT region) AS regions_seen, count(*) FILTER (gap >= 15) AS stale_gaps,
       max(gap) AS longest_gap_seconds
FROM steps
GROUP BY id, event_date
