"""Sessionization: group each key's rows into sessions, splitting wherever inactivity exceeds a given gap.

Time slots are as wide as the gap, so rows with the same key and slot always belong to the same session.
Sessions can therefore be computed from one aggregated row per key and slot, and even a heavily skewed key
sends at most one row per slot to the window function.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_session_ids(slots: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add a ``session`` id, starting at 1 for each key, to rows of ``key, slot, first_seen, last_seen``."""
    key_window = Window.partitionBy(key).orderBy("slot")
    is_same_session = F.col("first_seen") - F.lag("last_seen").over(
        key_window
    ) <= F.lit(gap)
    return slots.withColumn(
        "session", F.sum(F.when(is_same_session, 0).otherwise(1)).over(key_window)
    )


def with_sessions(df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Apply ``assign_session_ids`` to input with any number of rows per key and slot. The key must not be null."""
    slots = df.groupBy(key, "slot").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    return df.join(
        assign_session_ids(slots, key, gap).select(key, "slot", "session"),
        [key, "slot"],
    )
