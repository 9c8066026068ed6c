SELECT body ->> 'trip_id' AS trip_id, body ->> 'route_id' AS route_id, body ->> 'stop_id' AS stop_id,
    CASE WHEN json_type(body, 'stop_sequence') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(body ->> 'stop_sequence' AS INT) END AS stop_sequence,
    CASE WHEN json_type(body, 'delay_seconds') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(body ->> 'delay_seconds' AS INT) END AS delay_seconds,
    body ->> 'ingested_at' AS ingested_at, message_time AS kafka_timestamp,
    {{operators/delay_category}} AS delay_category
FROM ({{operators/message_objects}})
