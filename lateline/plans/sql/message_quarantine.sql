WITH messages AS ({{operators/message_objects}}),
fields AS (
    SELECT message_id, body, unnest(range(6)) AS place,
        unnest(['trip_id', 'route_id', 'stop_id', 'stop_sequence', 'delay_seconds', 'ingested_at']) AS name
    FROM messages WHERE body IS NOT NULL
), judged AS (
    SELECT *, coalesce(json_type(body, name), 'NULL') AS kind,
        CASE WHEN name IN ('stop_sequence', 'delay_seconds')
             THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(body ->> name AS INT) IS NOT NULL
             ELSE kind = 'VARCHAR' END AS fits
    FROM fields
), faults AS (
    SELECT message_id, bool_or(kind <> 'NULL') AS mistyped, string_agg(name, ',' ORDER BY place) AS bad_fields
    FROM judged WHERE NOT fits GROUP BY message_id
)
SELECT message_id, message_time,
    CASE WHEN coalesce(octet_length(message_value), 0) = 0 THEN 'empty'
         WHEN body IS NULL THEN 'not_object'
         WHEN mistyped THEN 'wrong_type'
         ELSE 'missing_field' END AS reason,
    bad_fields, coalesce(octet_length(message_value), 0) AS value_bytes
FROM messages LEFT JOIN faults USING (message_id)
WHERE body IS NULL OR bad_fields IS NOT NULL
