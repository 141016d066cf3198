SELECT record_id, id, ts_unix,
       lag(region) OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS from_region,
       region AS to_region
FROM {{located_positions}}
JOIN {{position_regions}} USING (record_id)
QUALIFY from_region IS DISTINCT FROM to_region
