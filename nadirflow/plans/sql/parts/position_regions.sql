-- The band and region of each position.
WITH belts AS (
    SELECT record_id, band_id, region_name,
           (lon_min IS NULL OR longitude >= lon_min)
               AND (lon_max IS NULL OR longitude < lon_max) AS holds
    FROM vehicle_positions
    LEFT JOIN region_bands ON latitude >= lat_min AND latitude < lat_max
)
SELECT record_id,
       min(band_id) FILTER (holds) AS band_id,
       coalesce(arg_min(region_name, band_id) FILTER (holds),
                if(count(band_id) > 0, 'Ocean', 'Unknown')) AS region
FROM belts
GROUP BY record_id
