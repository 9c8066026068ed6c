SELECT * REPLACE (
    CASE WHEN is_delayed THEN 'True' ELSE 'False' END AS is_delayed,
    strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f') AS ingested_at,
    strftime(processed_at, '%Y-%m-%d %H:%M:%S.%f') AS processed_at
)
FROM silver_observations
