WITH gaps AS (
    SELECT *, ingested_at - lag(ingested_at) OVER (PARTITION BY route_id ORDER BY ingested_at) AS gap
    FROM ({{operators/dated_rows}}) WHERE delay_category = 'severe'
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (PARTITION BY route_id ORDER BY ingested_at) AS episode
    FROM gaps
)
SELECT route_id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, count(*) AS observations,
    count(DISTINCT trip_id) AS trips, max(delay_seconds) AS max_delay_seconds
FROM numbered
GROUP BY route_id, episode
