WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_observations)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT column_name, count(name) AS row_count, count(name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (cell = '') END AS empty_count,
    CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length
FROM (DESCRIBE bronze_observations) LEFT JOIN cells ON name = column_name
GROUP BY column_name, column_type
