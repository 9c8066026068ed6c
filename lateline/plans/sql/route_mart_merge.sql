WITH staged AS (FROM ({{operators/staged_rows}}) UNION ALL FROM silver_observations WHERE trip_id <> '')
{{operators/route_mart_of_staged}}
