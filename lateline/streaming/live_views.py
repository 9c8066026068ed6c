"""Streaming aggregates that are updated after every micro-batch.

No watermarks are used, so late rows are never dropped. The state store holds the running aggregates, so earlier
input is never reprocessed. Each view is stored in ``Lake.maintained`` under the name defined here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lateline.functions.delays import is_severe
from lateline.functions.times import start_of_hour
from lateline.operators import marts
from lateline.operators.cleaning import to_silver
from lateline.operators.messages import to_bronze
from lateline.operators.observations import (
    filter_dated_observations,
    filter_with_trip_id,
)
from lateline.operators.staging import stage_silver
from lateline.plans.lake import Lake
from lateline.streaming.runner import start_stream, start_update_stream

HOUR_MART = "hour_mart"
ROUTE_WINDOWS = "route_windows"
STOP_BOARD = "stop_board"
ALERTS = "alerts"
ALERT_BASELINE = "alert_baseline"


def start_hour_mart(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the hour mart directly from the topic. It has at most 25 rows, so each batch overwrites it."""
    spark = messages.sparkSession
    totals_df = marts.to_delay_totals(stage_silver(to_silver(to_bronze(messages))))
    table = lake.maintained(spark, HOUR_MART)
    table.create(marts.delay_by_hour(totals_df).schema)

    def overwrite_mart(hourly_df: DataFrame, _: int) -> None:
        # Sorting multiple partitions would trigger a sampling pass and update the state twice.
        table.replace(marts.delay_by_hour(hourly_df.repartition(1)))

    writer = (
        marts.roll_up(totals_df, "hour_of_day")
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_mart)
    )
    return start_stream(spark, writer, lake.progress(HOUR_MART), every)


def start_route_windows(
    silver: DataFrame,
    lake: Lake,
    every: str | None = None,
    length: str = "15 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Aggregate delays per route over sliding windows of poll time. A batch rewrites only the affected days."""
    by_window = filter_dated_observations(silver).groupBy(
        "route_id", F.window("ingested_at", length, slide)
    )
    measures = {
        "observations": F.count("*"),
        "delayed_count": F.count_if("is_delayed"),
        "severe_count": F.count_if(is_severe()),
        "avg_delay_seconds": F.avg("delay_seconds"),
        "max_delay_seconds": F.max("delay_seconds"),
    }
    updates_df = by_window.agg(
        *(measure.alias(name) for name, measure in measures.items())
    ).select(
        "route_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *measures,
    )
    table = lake.maintained(silver.sparkSession, ROUTE_WINDOWS, day_of="window_start")
    table.create(updates_df.schema)
    keys = ["route_id", "window_start"]
    return start_update_stream(
        updates_df,
        lambda df, _: table.upsert(df, keys),
        lake.progress(ROUTE_WINDOWS),
        every,
    )


def start_stop_board(
    silver: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest observation per stop and route by poll time, breaking ties by greatest delay, then trip ID.

    The table is hash-partitioned by stop, and a batch rewrites only the affected buckets.
    """
    keys = ["stop_id", "route_id"]
    latest = F.max(F.struct("ingested_at", "delay_seconds", "trip_id"))
    updates_df = (
        filter_dated_observations(silver)
        .groupBy(*keys)
        .agg(
            *(
                latest[name].alias(name)
                for name in ("trip_id", "delay_seconds", "ingested_at")
            ),
            F.count("*").alias("observations"),
        )
    )
    table = lake.maintained(silver.sparkSession, STOP_BOARD, bucket_of="stop_id")
    table.create(updates_df.schema)
    return start_update_stream(
        updates_df,
        lambda df, _: table.upsert(df, keys),
        lake.progress(STOP_BOARD),
        every,
    )


def start_alerts(
    bronze: DataFrame,
    history: DataFrame,
    lake: Lake,
    every: str | None = None,
    excess_seconds: float = 300,
    min_observations: int = 10,
) -> StreamingQuery:
    """Flag the hours in which a route's mean delay far exceeds its hour-of-day baseline from ``history`` (Silver).

    An alert is deleted when later rows bring the mean back down. The baseline is saved on the first
    run, so all alerts in the table are evaluated against the same values.
    """
    spark = bronze.sparkSession
    baseline = lake.maintained(spark, ALERT_BASELINE)
    if not baseline.exists():
        by_hour = filter_dated_observations(history).groupBy(
            "route_id", F.hour("ingested_at").alias("hour_of_day")
        )
        baseline.replace(by_hour.agg(F.avg("delay_seconds").alias("baseline_seconds")))

    def with_baseline(hourly_df: DataFrame) -> DataFrame:
        # Drop unparseable timestamps here, because filtering earlier would parse every timestamp twice.
        keyed_df = hourly_df.dropna(subset="hour_start").withColumn(
            "hour_of_day", F.hour("hour_start")
        )
        return keyed_df.join(baseline.read(), ["route_id", "hour_of_day"], "left").drop(
            "hour_of_day"
        )

    hour_start = start_of_hour(F.col("ingested_at")).alias("hour_start")
    updates_df = (
        filter_with_trip_id(to_silver(bronze))
        .groupBy("route_id", hour_start)
        .agg(
            F.count("*").alias("observations"),
            F.avg("delay_seconds").alias("avg_delay_seconds"),
        )
    )
    excess_delay = F.col("avg_delay_seconds") - F.col("baseline_seconds")
    is_alert = (F.col("observations") >= min_observations) & (
        excess_delay > excess_seconds
    )
    table = lake.maintained(spark, ALERTS, day_of="hour_start")
    table.create(with_baseline(updates_df).schema)

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        table.upsert(with_baseline(batch_df), ["route_id", "hour_start"], keep=is_alert)

    return start_update_stream(updates_df, upsert_alerts, lake.progress(ALERTS), every)
