WITH published AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS polls,
           row_number() OVER (PARTITION BY id, ts_unix ORDER BY polled_at, poll_id) AS place
    FROM {{published_polls}}
)
SELECT id, polls, count(*) AS total_records,
       min(ts_unix) AS first_record, max(ts_unix) AS last_record,
       min(altitude) AS min_alt, max(altitude) AS max_alt,
       avg(altitude) AS avg_alt, avg(velocity) AS avg_vel
FROM published
WHERE place = 1 AND ts_unix BETWEEN 1 AND 2147483647
GROUP BY id, polls
