SELECT *,
       (SELECT count(*) FROM vehicle_positions WHERE ts_unix < 1758120000 - 86400) AS deleted_count,
       (SELECT count(*) FROM vehicle_positions WHERE ts_unix >= 1758120000 - 86400)
           AS remaining_records
FROM {{table_health}}
