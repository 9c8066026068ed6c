"""Quarantine records rejected by the main flow, with the reason. Each run overwrites the quarantine table."""

from pyspark.sql import DataFrame

from lateline.operators.cleaning import rejected_rows
from lateline.operators.messages import faulty_messages, value_bytes
from lateline.plans.lake import Lake


def quarantine_messages(messages_df: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine invalid messages with their raw payload, and return them with the payload replaced by its size."""
    lake.faulty_messages.overwrite(faulty_messages(messages_df))
    quarantined_df = lake.faulty_messages.read(messages_df.sparkSession)
    return quarantined_df.withColumn("value_bytes", value_bytes()).drop("message_value")


def quarantine_rejects(bronze_df: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine the Bronze rows rejected during cleaning, and return the quarantine table."""
    lake.rejected_rows.overwrite(rejected_rows(bronze_df))
    return lake.rejected_rows.read(bronze_df.sparkSession)
