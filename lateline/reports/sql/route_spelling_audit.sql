SELECT *, count(*) OVER route AS spellings, 100 * row_count / sum(row_count) OVER route AS share_pct
FROM (
    SELECT route_id AS raw_route_id, {{operators/cleaned_route}} AS route_id, count(*) AS row_count
    FROM bronze_observations WHERE route_id IS NOT NULL GROUP BY 1
)
WINDOW route AS (PARTITION BY route_id)
