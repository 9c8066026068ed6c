SELECT layer, delay_category, count(*) AS row_count,
    row_number() OVER (PARTITION BY layer ORDER BY count(*) DESC, delay_category NULLS LAST)::INT AS place
FROM (
    SELECT 'bronze' AS layer, delay_category FROM bronze_observations
    UNION ALL SELECT 'silver', delay_category FROM silver_observations
    UNION ALL SELECT 'warehouse', delay_category FROM warehouse_observations
)
GROUP BY layer, delay_category
