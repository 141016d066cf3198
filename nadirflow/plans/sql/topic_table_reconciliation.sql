WITH compared AS (
    SELECT make_timestamp(coalesce(p.ts_unix, m.ts_unix) * 1000000)::DATE AS event_date,
           CASE WHEN p.record_id IS NULL THEN 'topic'
                WHEN m.record_id IS NULL THEN 'table'
                WHEN (p.latitude, p.longitude, p.altitude_km, p.velocity_kmh, p.visibility)
                     IS NOT DISTINCT FROM
                     (m.latitude, m.longitude, m.altitude_km, m.velocity_kmh, m.visibility)
                THEN 'same'
                ELSE 'differing'
           END AS verdict
    FROM {{first_readings}} AS m
    FULL JOIN vehicle_positions AS p ON p.record_id = m.record_id
)
SELECT event_date,
       count(*) FILTER (verdict = 'same') AS same_keys,
       count(*) FILTER (verdict = 'differing') AS differing_keys,
       count(*) FILTER (verdict = 'topic') AS topic_only_keys,
       count(*) FILTER (verdict = 'table') AS table_only_keys
FROM compared
GROUP BY event_date
