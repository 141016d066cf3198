SELECT record_id,
       CASE WHEN latitude >= 0 THEN 'North' WHEN latitude < 0 THEN 'South' END AS lat_hemisphere,
       CASE WHEN longitude >= 0 THEN 'East' WHEN longitude < 0 THEN 'West' END AS lon_hemisphere,
       round(abs(latitude)::VARCHAR::DECIMAL(38, 20), 2) || '° ' || lat_hemisphere[1] || ', '
           || round(abs(longitude)::VARCHAR::DECIMAL(38, 20), 2) || '° ' || lon_hemisphere[1]
           AS location_text,
       6371 + altitude_km AS distance_from_center_km,
       velocity_kmh / 3.6 AS velocity_mps,
       coalesce(visibility, 'unknown') AS visibility_label,
       visibility IS NOT DISTINCT FROM 'daylight' AS is_daylight
FROM vehicle_positions
