-- The reading published for each poll: its answer, or else the orbit formula.
WITH timed AS (
    SELECT *, floor(epoch(polled_at))::BIGINT AS t, t % 5520 / 5520 AS f,
           abs(360 * f - 180 - t % 86400 / 240) AS sun_angle, outcome = 'ok' AS ok
    FROM {{answered_polls}}
)
SELECT poll_id, polled_at, vehicle_name AS name, vehicle_id AS id,
       if(ok, answered_ts, t) AS ts_unix,
       if(ok, latitude, round(51.6 * sin(2 * pi() * f), 6)) AS latitude,
       if(ok, longitude, round(360 * f - 180, 6)) AS longitude,
       if(ok, 408, round(408 + 1.5 * sin(4 * pi() * f), 2)) AS altitude,
       if(ok, 27600, round(27600 + 20 * cos(4 * pi() * f), 2)) AS velocity,
       if(NOT ok AND sun_angle > 100 AND sun_angle < 260, 'eclipsed', 'daylight') AS visibility,
       if(ok, 'real', 'model') AS source
FROM timed
