SELECT record_id,
       round(51.6 * sin(2 * pi() * phase), 6) AS model_latitude,
       round(360 * phase - 180, 6) AS model_longitude,
       round(408 + 1.5 * sin(4 * pi() * phase), 2) AS model_altitude,
       round(27600 + 20 * cos(4 * pi() * phase), 2) AS model_velocity,
       round(altitude_km - model_altitude, 6) AS altitude_residual,
       round(velocity_kmh - model_velocity, 6) AS velocity_residual
FROM {{dated_positions}}
