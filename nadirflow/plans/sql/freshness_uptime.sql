WITH ages AS (
    SELECT id, ts_unix, unnest(range(60)) AS age FROM vehicle_positions WHERE id IS NOT NULL
), covered AS (
    SELECT id, age,
           if(ts_unix + age BETWEEN 1758120000 - 86399 AND 1758120000, ts_unix + age, NULL) AS s
    FROM ages
)
SELECT id, count(DISTINCT s) FILTER (age < 15) AS fresh_seconds,
       count(DISTINCT s) AS active_seconds, fresh_seconds / 86400 AS fresh_share
FROM covered
GROUP BY id
