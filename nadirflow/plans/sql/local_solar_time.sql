SELECT record_id,
       if(longitude BETWEEN -180 AND 180, round(longitude * 240), NULL)::BIGINT AS offset_seconds,
       make_timestamp((ts_unix + offset_seconds) * 1000000)::VARCHAR AS local_time,
       hour(local_time::TIMESTAMP)::INT AS local_hour
FROM vehicle_positions
