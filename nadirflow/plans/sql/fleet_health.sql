SELECT * FROM {{table_health}}
