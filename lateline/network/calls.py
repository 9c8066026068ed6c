"""Derive stop calls and stop-to-stop passages by deduplicating polls to the latest observation per call."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lateline.functions.times import time_bucket_start
from lateline.operators.observations import (
    get_latest_per_call,
    filter_located_observations,
)
from lateline.operators.sessions import with_sessions
from lateline.sources.scratch import as_scratch_table

# Session gap: a run ends when its trip is absent from the feed for longer than this.
RUN_GAP = timedelta(minutes=30)


def trip_window(journey_col: str = "poll_date") -> WindowSpec:
    """Return a window over a trip's calls per day or run, in stop order. Partitions stay small at any poll rate."""
    return Window.partitionBy("trip_id", journey_col).orderBy("stop_sequence")


def get_stop_calls(silver: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per call (a vehicle's visit to a stop) with its final delay, report time and ``extra_cols``."""
    return get_latest_per_call(
        filter_located_observations(silver), "stop_id", *extra_cols
    )


def get_calls_by_run(silver: DataFrame, *extra_cols: str) -> DataFrame:
    """Like ``get_stop_calls``, but keyed by ``run`` number instead of date, so a trip can span midnight."""
    poll_time = F.col("ingested_at")
    observation = F.struct("ingested_at", "delay_seconds", "stop_id", *extra_cols)
    by_slot = (
        filter_located_observations(silver)
        .withColumn("slot", time_bucket_start(poll_time, RUN_GAP))
        .groupBy("trip_id", "slot", "stop_sequence")
    )
    intervals = by_slot.agg(
        F.min(poll_time).alias("first_seen"),
        F.max(poll_time).alias("last_seen"),
        F.max(observation).alias("latest"),
    )
    runs = with_sessions(
        as_scratch_table(intervals), "trip_id", RUN_GAP
    ).withColumnRenamed("session", "run")
    call_key = ("trip_id", "run", "stop_sequence")
    return (
        runs.groupBy(*call_key)
        .agg(F.max("latest").alias("latest"))
        .select(*call_key, "latest.*")
    )


def passages(calls: DataFrame, journey_col: str = "poll_date") -> DataFrame:
    """Return one row per pair of consecutive calls whose ``source`` and ``target`` stops differ.

    ``gain`` is the change in delay between the two stops. All other columns come from the source call.
    """
    delay = F.col("delay_seconds").cast("bigint")
    window = trip_window(journey_col)
    lead_cols = {
        "target": F.lead("source").over(window),
        "gain": F.lead(delay).over(window) - delay,
    }
    return (
        calls.withColumnRenamed("stop_id", "source")
        .withColumns(lead_cols)
        .filter(F.col("source") != F.col("target"))
    )


def build_ride_edges(calls: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return distinct ``source, target, length`` edges for single-vehicle rides of the given lengths, in passages."""
    end_stops = {
        str(length): F.lead("target", length - 1).over(trip_window())
        for length in lengths
    }
    rides = (
        passages(calls)
        .withColumns(end_stops)
        .unpivot("source", list(end_stops), "length", "end")
        .dropna()
        .distinct()
    )
    return rides.select(
        "source", F.col("end").alias("target"), F.col("length").cast("int")
    )
