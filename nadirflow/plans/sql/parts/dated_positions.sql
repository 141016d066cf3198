-- The positions with their UTC date, hour and phase in the nominal orbit.
SELECT *,
       make_timestamp(ts_unix * 1000000)::DATE AS event_date,
       floor(ts_unix / 3600)::BIGINT * 3600 AS hour_start,
       (ts_unix % 5520 + 5520) % 5520 / 5520 AS phase
FROM vehicle_positions
