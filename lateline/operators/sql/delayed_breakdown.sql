SELECT is_delayed, count(*) AS row_count FROM silver_observations GROUP BY ALL
