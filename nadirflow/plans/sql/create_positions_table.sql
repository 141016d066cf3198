SELECT * EXCLUDE (hour_start, phase) FROM {{dated_positions}}
