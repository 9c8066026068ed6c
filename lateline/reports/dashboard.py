"""Network-wide tables for dashboard charts and filters."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateline.functions.delays import is_severe
from lateline.functions.ratios import percent
from lateline.functions.times import time_bucket_start
from lateline.operators.observations import (
    filter_dated_observations,
    filter_with_trip_id,
)

LOCAL_TIMEZONE = "Europe/Lisbon"

_DIMENSIONS = ("route_id", "stop_id", "hour_of_day")
_GROUPING_SETS = {
    "network": (),
    "route": ("route_id",),
    "hour": ("hour_of_day",),
    "route_hour": ("route_id", "hour_of_day"),
    "route_stop": ("route_id", "stop_id"),
}


def build_weekly_heatmap(
    silver_df: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Compute delay metrics for each of the week's 168 hours in the given time zone. Monday is day 1.

    UTC offsets and DST transitions align to 15 minutes, so rows are pre-aggregated into such buckets before conversion.
    """
    bucketed_df = filter_dated_observations(silver_df).withColumn(
        "quarter", time_bucket_start(F.col("ingested_at"), timedelta(minutes=15))
    )
    measures = {
        "observations": F.count("*"),
        "delayed_count": F.count_if("is_delayed"),
        "seconds": F.sum("delay_seconds"),
    }
    totals_df = bucketed_df.groupBy("quarter").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(timezone), "quarter")
    hour_spine_df = silver_df.sparkSession.range(7 * 24, numPartitions=1).select(
        F.col("id").cast("int").alias("cell")
    )
    heatmap_df = (
        totals_df.withColumn("cell", F.weekday(local_time) * 24 + F.hour(local_time))
        .unionByName(hour_spine_df, allowMissingColumns=True)
        .groupBy("cell")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
    )
    return heatmap_df.select(
        (F.floor(F.col("cell") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("cell") % 24).alias("local_hour"),
        "observations",
        "delayed_count",
        percent(F.col("delayed_count"), F.col("observations")).alias("delay_rate_pct"),
        F.try_divide("seconds", "observations").alias("avg_delay_seconds"),
    )


def build_delay_histogram(silver_df: DataFrame) -> DataFrame:
    """Return the row count and cumulative percentage per minute of delay, with delays rounded up to whole minutes.

    The unpartitioned window runs only over the aggregated bins, at most 181 for the valid delay range.
    """
    upper_minute = F.ceil(F.col("delay_seconds") / 60).cast("int").alias("upper_minute")
    histogram_df = (
        filter_with_trip_id(silver_df)
        .groupBy(upper_minute)
        .agg(F.count("*").alias("observations"))
    )
    window = Window.orderBy("upper_minute")
    running_total = F.sum("observations").over(window)
    total = F.sum("observations").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram_df.withColumns(
        {
            "cumulative_observations": running_total,
            "within_pct": percent(running_total, total),
        }
    )


def compute_drilldown_totals(silver_df: DataFrame) -> DataFrame:
    """Compute subtotals at the network, route, hour, route-hour and route-stop levels in one table.

    Repeated polls of a trip at a stop are pre-aggregated before the rows are expanded into the five grouping sets.
    """
    observations_df = filter_with_trip_id(silver_df).withColumn(
        "hour_of_day", F.hour("ingested_at")
    )
    pre_aggregated_df = observations_df.groupBy(*_DIMENSIONS, "trip_id").agg(
        F.count("*").alias("rows"),
        F.count_if("is_delayed").alias("delayed"),
        F.count_if(is_severe()).alias("severe"),
        F.sum("delay_seconds").alias("seconds"),
    )
    level = F.coalesce(
        *(
            F.when(F.grouping_id() == _grouping_id(keys), name)
            for name, keys in _GROUPING_SETS.items()
        )
    )
    measures = {
        "observations": F.sum("rows"),
        "trips": F.count_distinct("trip_id"),
        "delayed_count": F.sum("delayed"),
        "severe_count": F.sum("severe"),
        "avg_delay_seconds": F.sum("seconds") / F.sum("rows"),
    }
    totals_df = pre_aggregated_df.groupingSets(
        [list(keys) for keys in _GROUPING_SETS.values()], *_DIMENSIONS
    ).agg(
        level.alias("level"),
        *(measure.alias(name) for name, measure in measures.items())
    )
    return totals_df.select("level", *_DIMENSIONS, *measures)


def _grouping_id(keys: tuple[str, ...]) -> int:
    """Return Spark's grouping ID: one bit set per omitted dimension, with the first dimension most significant."""
    return sum(
        1 << bit for bit, name in enumerate(reversed(_DIMENSIONS)) if name not in keys
    )
