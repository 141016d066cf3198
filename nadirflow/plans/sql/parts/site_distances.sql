-- The distance from every located position to every usable site.
SELECT p.record_id, p.id, p.ts_unix, s.site_id,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(s.latitude - p.latitude) / 2) ^ 2
           + cos(radians(p.latitude)) * cos(radians(s.latitude))
             * sin(radians(s.longitude - p.longitude) / 2) ^ 2))) AS km
FROM {{located_positions}} AS p
JOIN ground_sites AS s ON s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
