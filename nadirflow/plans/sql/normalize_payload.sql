SELECT poll_id, vehicle_id AS id, vehicle_name AS name, outcome,
       if(outcome = 'ok', answered_ts, NULL) AS ts_unix,
       if(outcome = 'ok', latitude, NULL) AS latitude,
       if(outcome = 'ok', longitude, NULL) AS longitude,
       if(outcome = 'ok', 408::DOUBLE, NULL) AS altitude,
       if(outcome = 'ok', 27600::DOUBLE, NULL) AS velocity,
       if(outcome = 'ok', 'daylight', NULL) AS visibility
FROM {{answered_polls}}
