WITH staged AS ({{operators/staged_rows}})
{{operators/hour_mart_of_staged}}
