-- Each message once, with the fields that are readable and the reason for rejecting it, if any.
WITH texts AS (
    SELECT DISTINCT *, try(decode(msg_value)) AS text FROM telemetry_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM texts
), fields AS (
    SELECT * EXCLUDE (text),
           doc IS NOT NULL AS is_object,
           doc ->> 'name' AS name,
           CASE WHEN regexp_full_match(doc -> 'id', '-?\d+')
                THEN try_cast(doc ->> 'id' AS BIGINT) END AS id,
           try_cast((doc -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
           try_cast((doc -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
           try_cast((doc -> 'altitude')::VARCHAR AS DOUBLE) AS altitude,
           try_cast((doc -> 'velocity')::VARCHAR AS DOUBLE) AS velocity,
           CASE WHEN regexp_full_match(doc -> 'timestamp', '-?\d+')
                THEN try_cast(doc ->> 'timestamp' AS BIGINT) END AS ts_unix,
           doc ->> 'visibility' AS visibility
    FROM objects
)
SELECT *,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'not_json_object'
            WHEN id IS NULL THEN 'bad_id'
            WHEN ts_unix IS NULL OR ts_unix NOT BETWEEN 1 AND 2147483647 THEN 'bad_timestamp'
       END AS reason
FROM fields
