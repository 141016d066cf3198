WITH angles AS (
    SELECT *, abs(longitude - (ts_unix % 86400 + 86400) % 86400 / 240) AS d
    FROM vehicle_positions
    WHERE longitude BETWEEN -180 AND 180
)
SELECT record_id,
       if(d > 100 AND d < 260, 'eclipsed', 'daylight') AS plain_label,
       if(d % 360 > 100 AND d % 360 < 260, 'eclipsed', 'daylight') AS wrapped_label,
       if(visibility IN ('daylight', 'eclipsed'), wrapped_label = visibility, NULL) AS agrees
FROM angles
