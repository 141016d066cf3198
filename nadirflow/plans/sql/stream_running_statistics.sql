SELECT * FROM {{vehicle_statistics}}
