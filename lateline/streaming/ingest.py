"""Ingestion streams that append observations to a table with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lateline.operators.cleaning import to_silver
from lateline.operators.messages import to_bronze
from lateline.plans.lake import Lake
from lateline.streaming.runner import start_stream


def start_bronze_ingest(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append every message to Bronze, including late, duplicate and malformed ones. Requires no shuffle."""
    writer = lake.bronze.streamed.sink(to_bronze(messages))
    return start_stream(messages.sparkSession, writer, lake.progress("bronze"), every)


def start_silver(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Clean incoming messages and append them to a Silver table that never needs a rebuild."""
    writer = lake.live_silver.sink(to_silver(to_bronze(messages)))
    return start_stream(messages.sparkSession, writer, lake.progress("silver"), every)
