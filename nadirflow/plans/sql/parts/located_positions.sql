-- The positions that name their vehicle and lie on the globe.
SELECT *
FROM {{dated_positions}}
WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
