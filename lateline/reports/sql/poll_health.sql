WITH polls AS (
    SELECT ingested_at, count(*) AS records, count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes,
        (epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER (ORDER BY ingested_at)) // 1000000 AS gap_seconds
    FROM silver_observations WHERE ingested_at IS NOT NULL GROUP BY ingested_at
)
SELECT *, CASE WHEN gap_seconds IS NOT NULL THEN greatest(gap_seconds // 60 - 1, 0) END AS missed_polls FROM polls
