"""Common Silver filters and aggregations used by reports, models and live views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.functions.identifiers import has_trip_id

# A call is one vehicle's visit to one stop. Trip ids are reused across days, so the key includes the date.
CALL_KEY = ("trip_id", "poll_date", "stop_sequence")


def filter_with_trip_id(silver: DataFrame) -> DataFrame:
    """Keep observations that have a trip id."""
    return silver.filter(has_trip_id())


def filter_dated_observations(silver: DataFrame) -> DataFrame:
    """Keep observations with a trip id and a poll timestamp, and add its UTC date as ``poll_date``."""
    timestamped = filter_with_trip_id(silver).filter(F.col("ingested_at").isNotNull())
    return timestamped.withColumn("poll_date", F.col("ingested_at").cast("date"))


def filter_sequenced_observations(silver: DataFrame) -> DataFrame:
    """Keep dated observations with a non-null ``stop_sequence``, which completes the call key."""
    return filter_dated_observations(silver).filter(F.col("stop_sequence").isNotNull())


def filter_located_observations(silver: DataFrame) -> DataFrame:
    """Keep dated observations whose ``stop_id`` and ``stop_sequence`` are set to non-default values."""
    return filter_dated_observations(silver).filter(
        (F.col("stop_id") != "") & (F.col("stop_sequence") > 0)
    )


def get_latest_per_call(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest observation per call: its key, ``ingested_at``, ``delay_seconds`` and ``extra_columns``.

    Ties are broken by the largest delay, then by the largest ``extra_columns`` values in order. Using ``max``
    allows partial aggregation before the shuffle, and the results can be re-aggregated in any order.
    """
    latest = F.max(F.struct("ingested_at", "delay_seconds", *extra_columns))
    return (
        df.groupBy(*CALL_KEY).agg(latest.alias("latest")).select(*CALL_KEY, "latest.*")
    )


def aggregate_daily_route_delays(silver: DataFrame) -> DataFrame:
    """Compute ``observations``, ``delayed_count`` and ``avg_delay_seconds`` per route and date."""
    return (
        filter_dated_observations(silver)
        .groupBy("route_id", "poll_date")
        .agg(
            F.count("*").alias("observations"),
            F.count_if("is_delayed").alias("delayed_count"),
            F.avg("delay_seconds").alias("avg_delay_seconds"),
        )
    )
