WITH polls AS (
    SELECT ingested_at,
        coalesce(lead(ingested_at) OVER (ORDER BY ingested_at) > ingested_at + INTERVAL 5 MINUTE, true) AS is_last
    FROM (SELECT DISTINCT ingested_at FROM silver_observations WHERE ingested_at IS NOT NULL)
), stretches AS (
    SELECT ingested_at, CASE WHEN NOT is_last THEN sum(is_last::INT) OVER (ORDER BY ingested_at) END AS stretch
    FROM polls
), gaps AS (
    SELECT route_id, (epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER segment) // 1000000 AS gap,
        CASE WHEN stretch = lag(stretch) OVER segment AND gap < 3600 THEN gap END AS headway
    FROM ({{network/run_passages}}) JOIN stretches USING (ingested_at)
    WINDOW segment AS (PARTITION BY route_id, from_stop_id, to_stop_id ORDER BY ingested_at)
)
SELECT route_id, count(headway) AS headways, count(*) FILTER (gap >= 3600) AS service_breaks,
    count(gap) - headways - service_breaks AS unobserved_gaps,
    avg(headway) AS avg_headway_seconds, 100 * avg((headway < 120)::INT) AS bunched_pct,
    sum(headway * headway) / nullif(2 * sum(headway), 0) AS avg_wait_seconds,
    avg_wait_seconds - avg_headway_seconds / 2 AS excess_wait_seconds
FROM (SELECT DISTINCT route_id FROM silver_observations) LEFT JOIN gaps USING (route_id)
GROUP BY route_id
