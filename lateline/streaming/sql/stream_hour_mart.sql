WITH staged AS (FROM ({{streaming/cleaned_messages}}) WHERE trip_id <> '')
{{operators/hour_mart_of_staged}}
