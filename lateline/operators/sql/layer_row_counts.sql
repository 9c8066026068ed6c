WITH with_ids AS (
    FROM bronze_observations WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL
), silver AS (
    FROM with_ids WHERE delay_seconds BETWEEN -3600 AND 7200
), steps AS (
    SELECT 1 AS step, 'bronze' AS layer, count(*) AS row_count FROM bronze_observations
    UNION ALL SELECT 2, 'with_ids', count(*) FROM with_ids
    UNION ALL SELECT 3, 'silver', count(*) FROM silver
    UNION ALL SELECT 4, 'staging', count(*) FROM silver WHERE trip_id <> ''
)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY step) - row_count, 0) AS dropped_rows FROM steps
