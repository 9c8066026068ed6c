WITH staged AS (FROM ({{operators/cleaned_bronze}}) WHERE trip_id <> '')
{{operators/route_mart_of_staged}}
