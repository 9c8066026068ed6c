"""Derive actual arrival times from the timetable and the reported delays."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lateline.functions.identifiers import has_trip_id
from lateline.functions.times import (
    add_seconds,
    time_bucket_index,
    explode_time_buckets,
)

# Trip ids repeat across days, so the key includes the service date.
TRIP_KEY = ("trip_id", "service_date")

# An observation can match a scheduled arrival from LEAD before it until LAG after it.
LEAD, LAG = timedelta(hours=1), timedelta(hours=2)


def filter_valid_stop_times(timetable: DataFrame) -> DataFrame:
    """Return the rows that have a trip id and a scheduled arrival."""
    return timetable.filter(has_trip_id() & F.col("scheduled_arrival").isNotNull())


def trip_stop_window() -> WindowSpec:
    """Return a window partitioned by scheduled trip and ordered by stop sequence."""
    return Window.partitionBy(*TRIP_KEY).orderBy("stop_sequence")


def compute_actual_arrivals(timetable: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one row per scheduled stop time, with ``delay_seconds``, the delay's ``source`` and ``actual_arrival``.

    The source is ``reported`` (the latest poll with a delay for the stop time), ``carried`` (forward-filled within
    the trip) or ``unknown``. A delay of 0 is treated as missing, because the feed also sends 0 when it has no arrival.
    """
    poll_time = F.col("ingested_at")
    scheduled = F.col("scheduled_arrival")
    earliest_entry = F.min(F.struct(scheduled, "stop_id", "route_id")).alias("plan")
    stop_times = (
        filter_valid_stop_times(timetable)
        .groupBy(*TRIP_KEY, "stop_sequence")
        .agg(earliest_entry)
    )
    stop_times = stop_times.select(
        *TRIP_KEY,
        "plan.route_id",
        "stop_sequence",
        "plan.stop_id",
        "plan.scheduled_arrival"
    )

    # Pre-aggregate the reports and join on a time bucket, so each stop time joins to only a few hours of polls.
    by_poll = silver.filter(F.col("delay_seconds") != 0).groupBy(
        "trip_id", "stop_sequence", poll_time
    )
    reports = by_poll.agg(F.max("delay_seconds").alias("delay")).withColumn(
        "slot", time_bucket_index(poll_time, LEAD + LAG)
    )
    bucketed = stop_times.withColumn(
        "slot", explode_time_buckets(scheduled - LEAD, scheduled + LAG, LEAD + LAG)
    )
    latest_delay = F.max_by(
        "delay", F.when(poll_time.between(scheduled - LEAD, scheduled + LAG), poll_time)
    )
    joined = bucketed.join(reports, ["trip_id", "stop_sequence", "slot"], "left")
    reported = joined.groupBy(*stop_times.columns).agg(latest_delay.alias("reported"))

    delay = F.last("reported", ignorenulls=True).over(trip_stop_window())
    source = (
        F.when(F.col("reported").isNotNull(), "reported")
        .when(delay.isNotNull(), "carried")
        .otherwise("unknown")
    )
    arrival_columns = {
        "delay_seconds": delay,
        "source": source,
        "actual_arrival": add_seconds(scheduled, delay),
    }
    return reported.withColumns(arrival_columns).drop("reported")
