"""Public-transport delay analytics on Spark, from raw feed snapshots to validated marts, reports and models."""
