WITH members AS (
    SELECT make_timestamp(epoch_us(broker_ts))::DATE AS arrival_date, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(member.type)
                WHEN regexp_full_match(member.value, '-?\d+') THEN 'integer'
                ELSE 'decimal'
           END AS json_type
    FROM {{decoded_messages}} AS m, json_each(m.doc) AS member
    QUALIFY row_number() OVER (
        PARTITION BY partition_id, msg_offset, member.key ORDER BY member.id DESC
    ) = 1
)
SELECT arrival_date, field_name, json_type, count(*) AS messages,
       (field_name IN ('name', 'visibility') AND json_type = 'string')
           OR (field_name IN ('id', 'timestamp') AND json_type = 'integer')
           OR (field_name IN ('latitude', 'longitude', 'altitude', 'velocity')
               AND json_type IN ('integer', 'decimal')) AS expected
FROM members
GROUP BY arrival_date, field_name, json_type
