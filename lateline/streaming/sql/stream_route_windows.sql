SELECT route_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS observations,
    count(*) FILTER (is_delayed) AS delayed_count, count(*) FILTER (delay_category = 'severe') AS severe_count,
    avg(delay_seconds) AS avg_delay_seconds, max(delay_seconds) AS max_delay_seconds
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ingested_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM ({{operators/dated_rows}})
)
GROUP BY route_id, window_start
