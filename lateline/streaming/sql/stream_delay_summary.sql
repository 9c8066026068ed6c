WITH staged AS (FROM silver_observations WHERE trip_id <> '')
{{operators/summary_of_staged}}
