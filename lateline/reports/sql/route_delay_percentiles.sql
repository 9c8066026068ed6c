SELECT route_id, n AS observations, delays[1] AS min_seconds,
    delays[(25 * n + 99) // 100] AS p25_seconds, delays[(50 * n + 99) // 100] AS p50_seconds,
    delays[(75 * n + 99) // 100] AS p75_seconds, delays[(95 * n + 99) // 100] AS p95_seconds,
    delays[n] AS max_seconds
FROM (
    SELECT route_id, count(*) AS n, list_sort(list(delay_seconds)) AS delays
    FROM silver_observations WHERE trip_id <> '' GROUP BY route_id
)
