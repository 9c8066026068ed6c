-- The last word on each call of each run. A run lasts until its trip is not listed for over half an hour.
WITH marked AS (
    SELECT *,
        ingested_at - INTERVAL 30 MINUTE > lag(ingested_at) OVER (PARTITION BY trip_id ORDER BY ingested_at) AS is_new
    FROM ({{operators/located_rows}})
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY trip_id ORDER BY ingested_at) AS run FROM marked
)
SELECT * FROM numbered
QUALIFY row_number() OVER (
    PARTITION BY trip_id, run, stop_sequence
    ORDER BY ingested_at DESC, delay_seconds DESC, stop_id DESC, route_id DESC
) = 1
