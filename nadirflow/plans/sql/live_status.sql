SELECT id, ts_unix, region,
       id || ' is over ' || region || ' at ' || round(altitude_km::VARCHAR::DECIMAL(38, 20), 1)
           || ' km, traveling at ' || format('{:,}', round(velocity_kmh)::BIGINT) || ' km/h'
           AS status_text
FROM {{latest_positions}}
JOIN {{position_regions}} USING (record_id)
