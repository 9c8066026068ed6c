SELECT stop_id, route_id, trip_id, delay_seconds, ingested_at, count(*) OVER pair AS observations
FROM ({{operators/dated_rows}})
WINDOW pair AS (PARTITION BY stop_id, route_id)
QUALIFY row_number() OVER (pair ORDER BY ingested_at DESC, delay_seconds DESC, trip_id DESC) = 1
