-- Each poll once, with what its answer held and its outcome.
WITH objects AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(response_body) AND regexp_matches(response_body, '^\s*\{')
                THEN response_body END AS doc
    FROM api_polls
), fields AS (
    SELECT *,
           try_cast(doc ->> '$.position.latitude' AS DOUBLE) AS latitude,
           try_cast(doc ->> '$.position.longitude' AS DOUBLE) AS longitude,
           CASE WHEN regexp_full_match(doc -> 'timestamp', '-?\d+')
                THEN try_cast(doc ->> 'timestamp' AS BIGINT) END AS answered_ts
    FROM objects
)
SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE THEN 'bad_position'
            WHEN answered_ts IS NULL THEN 'bad_timestamp'
            ELSE 'ok'
       END AS outcome
FROM fields
