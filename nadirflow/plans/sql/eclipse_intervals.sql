WITH steps AS (
    SELECT *, visibility = lag(visibility) OVER track
                  AND ts_unix - lag(ts_unix) OVER track < 300 AS stays
    FROM vehicle_positions
    WHERE id IS NOT NULL AND visibility IN ('daylight', 'eclipsed')
    WINDOW track AS (PARTITION BY id ORDER BY ts_unix, record_id)
), numbered AS (
    SELECT *, count(*) FILTER (stays IS NOT TRUE)
                  OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS spell_no
    FROM steps
), spells AS (
    SELECT id, spell_no, visibility, min(ts_unix) AS start_ts, max(ts_unix) AS end_ts,
           count(*) AS points
    FROM numbered
    GROUP BY ALL
)
SELECT *, (start_ts - lag(end_ts) OVER life < 300
           AND lead(start_ts) OVER life - end_ts < 300) IS TRUE AS is_complete
FROM spells
WINDOW life AS (PARTITION BY id ORDER BY spell_no)
