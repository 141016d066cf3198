SELECT id, * EXCLUDE (id),
       row_number() OVER (ORDER BY ts_unix DESC, record_id DESC) = 1 AS is_newest
FROM {{latest_positions}}
