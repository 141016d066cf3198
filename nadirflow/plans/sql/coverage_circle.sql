WITH latest AS (
    SELECT *
    FROM {{located_positions}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_unix DESC, record_id DESC) = 1
), rings AS (
    SELECT *, unnest(range(0, 361, 10))::INT AS angle FROM latest
)
SELECT id, angle, record_id,
       round(latitude + 500 / 111 * sin(radians(angle)), 6) AS circle_lat,
       CASE WHEN abs(latitude) < 90
            THEN round(longitude + 500 / 111 * cos(radians(angle)) / cos(radians(latitude)), 6)
       END AS circle_lon
FROM rings
