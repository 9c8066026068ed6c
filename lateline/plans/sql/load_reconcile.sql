WITH sides AS (
    SELECT 'before' AS phase, delay_category, 1 AS in_source, 0 AS in_target FROM silver_observations
    UNION ALL SELECT 'before', delay_category, 0, 1 FROM warehouse_observations
    UNION ALL SELECT 'after', delay_category, 1, 1 FROM silver_observations
    UNION ALL SELECT unnest(['before', 'after']), NULL, 0, 0
)
SELECT phase, CASE grouping(delay_category) WHEN 0 THEN 'category' ELSE 'total' END AS scope, delay_category,
    sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows,
    source_rows = target_rows AS counts_match
FROM sides
GROUP BY GROUPING SETS ((phase, delay_category), (phase))
HAVING scope = 'total' OR source_rows + target_rows > 0
