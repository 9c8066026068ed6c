"""Detect scheduled trips that never appeared in the feed. Delay metrics do not capture cancellations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateline.functions.times import time_bucket_index
from lateline.operators.hot_groups import compute_band_offsets
from lateline.sources.scratch import as_scratch_table
from lateline.timetable.stop_times import LAG, LEAD, TRIP_KEY, filter_valid_stop_times


def find_missed_trips(timetable: DataFrame, silver: DataFrame) -> DataFrame:
    """Return scheduled trips with no observation from one hour before their start to two hours after their end.

    ``feed_polls`` counts the polls between a trip's scheduled start and end. If it is 0, the trip may have run unobserved.
    """
    trips = (
        filter_valid_stop_times(timetable)
        .groupBy(*TRIP_KEY)
        .agg(
            F.min("route_id").alias("route_id"),
            F.min("scheduled_arrival").alias("scheduled_start"),
            F.max("scheduled_arrival").alias("scheduled_end"),
            F.count_distinct("stop_sequence").alias("scheduled_stops"),
        )
    )
    observations = silver.select("trip_id", F.col("ingested_at").alias("time")).dropna(
        subset="time"
    )
    return _with_poll_counts(
        _filter_unobserved_trips(trips, observations),
        observations.select("time").distinct(),
    )


def _filter_unobserved_trips(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the trips with no observation in their matching interval.

    The interval is at least one time bucket wide, so only each bucket's first and last observations are needed.
    """
    time = F.col("time")
    bounds = F.array(F.min(time), F.max(time)).alias("ends")
    buckets = observations.groupBy("trip_id", time_bucket_index(time, LEAD + LAG)).agg(
        bounds
    )
    endpoints = buckets.select("trip_id", F.explode("ends").alias("time")).withColumn(
        "seen", time
    )
    events = trips.withColumn("time", F.col("scheduled_start") - LEAD).unionByName(
        endpoints, allowMissingColumns=True
    )
    with_next_seen = events.withColumn(
        "next_seen",
        F.min("seen").over(Window.partitionBy("trip_id").orderBy(time.desc())),
    )
    is_observed = F.col("next_seen") <= F.col("scheduled_end") + LAG
    return with_next_seen.filter(
        F.col("seen").isNull() & ~is_observed.eqNullSafe(True)
    ).select(*trips.columns)


def _with_poll_counts(trips: DataFrame, polls: DataFrame) -> DataFrame:
    """Add ``feed_polls``: the cumulative poll count at a trip's end minus the count before its start.

    The running sum is partitioned by day and offset by the total of the earlier days.
    """
    bounds = F.stack(
        F.lit(2), "scheduled_start", F.lit(-1), "scheduled_end", F.lit(1)
    ).alias("time", "sign")
    timeline = trips.select("*", bounds).unionByName(
        polls.withColumn("sign", F.lit(0)), allowMissingColumns=True
    )
    events = as_scratch_table(timeline.withColumn("band", F.col("time").cast("date")))
    is_poll = (F.col("sign") == 0).cast("int")
    running_count = F.col("before_band") + F.sum(is_poll).over(
        Window.partitionBy("band").orderBy("time", "sign")
    )
    signed_counts = events.join(
        compute_band_offsets(events, [], is_poll), "band"
    ).withColumn("polls", F.col("sign") * running_count)
    return (
        signed_counts.filter(F.col("sign") != 0)
        .groupBy(*trips.columns)
        .agg(F.sum("polls").alias("feed_polls"))
    )
