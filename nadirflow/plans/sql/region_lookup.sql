SELECT record_id, id, band_id, region
FROM vehicle_positions
JOIN {{position_regions}} USING (record_id)
