SELECT id, ts_unix,
       round(latitude::VARCHAR::DECIMAL(38, 20), 4) || '°' AS latitude_text,
       round(longitude::VARCHAR::DECIMAL(38, 20), 4) || '°' AS longitude_text,
       round(altitude_km::VARCHAR::DECIMAL(38, 20), 2) || ' km' AS altitude_text,
       round(velocity_kmh::VARCHAR::DECIMAL(38, 20)) || ' km/h' AS velocity_text,
       round((velocity_kmh / 3.6)::VARCHAR::DECIMAL(38, 20)) || ' m/s' AS speed_text,
       coalesce(visibility, 'unknown') AS visibility_label
FROM {{latest_positions}}
