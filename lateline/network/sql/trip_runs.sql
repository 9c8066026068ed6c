WITH gaps AS (
    SELECT *, ingested_at - lag(ingested_at) OVER (PARTITION BY trip_id ORDER BY ingested_at) AS gap
    FROM ({{operators/dated_rows}})
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY trip_id ORDER BY ingested_at) AS run
    FROM gaps
)
SELECT trip_id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, count(*) AS observations,
    count(DISTINCT ingested_at) AS polls, count(DISTINCT stop_id) AS stops,
    first(delay_seconds ORDER BY ingested_at, stop_sequence NULLS LAST, delay_seconds DESC) AS first_delay_seconds,
    first(delay_seconds ORDER BY ingested_at DESC, stop_sequence DESC NULLS LAST, delay_seconds DESC)
        AS last_delay_seconds,
    max(delay_seconds) AS max_delay_seconds
FROM numbered
GROUP BY trip_id, run
