-- What the Silver stream stores, apart from the time of each batch.
WITH bronze AS ({{streaming/bronze_stream_ingest}})
{{operators/silver_of_bronze}}
