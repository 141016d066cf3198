WITH active AS (
    SELECT site_id, id, record_id, round(km, 3) AS distance_km
    FROM {{site_distances}}
    WHERE ts_unix > 1758120000 - 60
    QUALIFY row_number() OVER (PARTITION BY site_id, id ORDER BY ts_unix DESC, record_id DESC) = 1
)
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY distance_km, id))::INT AS nearness,
       id, record_id, distance_km, distance_km <= 500 AS in_range
FROM active
QUALIFY nearness <= 3
