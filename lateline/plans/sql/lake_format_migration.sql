WITH layers AS (
    SELECT 'bronze' AS layer, kafka_timestamp AS time, *, count(*) AS copies FROM bronze_observations GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'silver' AS layer, ingested_at AS time, * EXCLUDE (ingested_at), count(*) AS copies
    FROM silver_observations
    GROUP BY ALL
)
SELECT layer, time::DATE AS row_date, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
    count(DISTINCT trip_id) AS trips, sum(copies * delay_seconds)::BIGINT AS delay_seconds_sum, max(time) AS last_time
FROM layers
GROUP BY 1, 2
