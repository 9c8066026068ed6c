-- What a rebuild of Silver stores, apart from the time of the run.
WITH bronze AS (FROM bronze_observations)
{{operators/silver_of_bronze}}
