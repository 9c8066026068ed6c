"""Trip-level analysis of feed polls: runs, final delays and delay estimate history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateline.functions.delays import DEFAULT_DELAY_RULES
from lateline.functions.ratios import percent
from lateline.functions.times import seconds_between, time_bucket_start
from lateline.network.calls import RUN_GAP
from lateline.operators.observations import (
    CALL_KEY,
    filter_dated_observations,
    get_latest_per_call,
    filter_located_observations,
    filter_sequenced_observations,
)
from lateline.operators.sessions import assign_session_ids
from lateline.sources.scratch import materialize


def sessionize_trip_runs(silver: DataFrame, gap: timedelta = RUN_GAP) -> DataFrame:
    """Return one row per trip run, starting a new run when the trip's polls are more than ``gap`` apart.

    The first delay comes from the lowest stop sequence in the first poll, and the last delay from the highest
    in the last poll. Rows with a null sequence are only a fallback, and ties go to the largest delay.
    """
    observations = filter_dated_observations(silver).withColumn(
        "slot", time_bucket_start(F.col("ingested_at"), gap)
    )
    slots = materialize(
        assign_session_ids(
            _merge_intervals(_polls_to_intervals(observations), "slot"), "trip_id", gap
        )
    )
    visits = (
        observations.select("trip_id", "slot", "stop_id")
        .distinct()
        .join(slots, ["trip_id", "slot"])
    )
    stop_counts = visits.groupBy("trip_id", "session").agg(
        F.count_distinct("stop_id").alias("stops")
    )
    count_cols = ("observations", "polls", "stops")
    delay_cols = ("first_delay_seconds", "last_delay_seconds", "max_delay_seconds")
    runs = _merge_intervals(slots, "session").join(stop_counts, ["trip_id", "session"])
    return runs.select("trip_id", "first_seen", "last_seen", *count_cols, *delay_cols)


def compare_final_and_polled_delays(silver: DataFrame) -> DataFrame:
    """Return each route's mean delay and delay rate, both over each call's final report and over all polls."""

    def aggregate_by_route(df: DataFrame, count_alias: str, prefix: str) -> DataFrame:
        delayed_count = F.count_if(
            DEFAULT_DELAY_RULES.is_delayed(F.col("delay_seconds"))
        )
        return df.groupBy("route_id").agg(
            F.count("*").alias(count_alias),
            F.avg("delay_seconds").alias(f"{prefix}_avg_seconds"),
            percent(delayed_count, F.count("*")).alias(f"{prefix}_rate_pct"),
        )

    observations = filter_located_observations(silver)
    final_stats = aggregate_by_route(
        get_latest_per_call(observations, "route_id"), "calls", "final"
    )
    return final_stats.join(
        aggregate_by_route(observations, "observations", "polled"), "route_id"
    )


def build_estimate_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each call's delay estimates, with a validity interval per version.

    All steps after deduplication are partitioned by call, so they share one shuffle.
    """
    call_window = Window.partitionBy(*CALL_KEY).orderBy("ingested_at")
    is_unchanged = F.lag("delay_seconds").over(call_window) == F.col("delay_seconds")
    versioned_reports = _deduplicate_reports(
        filter_sequenced_observations(silver)
    ).withColumn(
        "version_number",
        F.sum(F.when(is_unchanged, 0).otherwise(1)).over(call_window).cast("int"),
    )
    versions = versioned_reports.groupBy(
        *CALL_KEY, "version_number", "delay_seconds"
    ).agg(F.count("*").alias("reports"), F.min("ingested_at").alias("valid_from"))
    version_window = Window.partitionBy(*CALL_KEY).orderBy("version_number")
    return versions.withColumn("valid_to", F.lead("valid_from").over(version_window))


def compute_estimate_errors(
    silver: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Aggregate estimate errors relative to each call's final report, by lead time in whole minutes."""
    latest_first = Window.partitionBy(*CALL_KEY).orderBy(F.desc("ingested_at"))
    poll_time = F.col("ingested_at")
    delay = F.col("delay_seconds").cast("bigint")
    reports = _deduplicate_reports(filter_located_observations(silver)).withColumns(
        {
            "final_at": F.first(poll_time).over(latest_first),
            "error": delay - F.first(delay).over(latest_first),
        }
    )
    lead_minutes = F.floor(seconds_between(poll_time, F.col("final_at")) / 60).cast(
        "int"
    )
    return (
        reports.filter(poll_time < F.col("final_at"))
        .groupBy(lead_minutes.alias("lead_minutes"))
        .agg(
            F.count("*").alias("estimates"),
            F.avg("error").alias("mean_error_seconds"),
            F.avg(F.abs("error")).alias("mean_abs_error_seconds"),
            percent(
                F.count_if(F.abs("error") <= tolerance_seconds), F.count("*")
            ).alias("within_minute_pct"),
        )
    )


def _polls_to_intervals(observations: DataFrame) -> DataFrame:
    """Aggregate each poll of a trip into a zero-length interval that can be merged into a run."""
    poll_time = F.col("ingested_at")
    delay = F.col("delay_seconds")
    max_delay = F.max(delay)
    polls = observations.groupBy("trip_id", "slot", poll_time).agg(
        F.count("*").alias("observations"),
        F.coalesce(
            F.min_by(delay, _sequence_sort_key(F.bitwise_not(delay))), max_delay
        ).alias("first_delay_seconds"),
        F.coalesce(F.max_by(delay, _sequence_sort_key(delay)), max_delay).alias(
            "last_delay_seconds"
        ),
        max_delay.alias("max_delay_seconds"),
    )
    return polls.withColumns(
        {"first_seen": poll_time, "last_seen": poll_time, "polls": F.lit(1)}
    )


def _sequence_sort_key(tiebreaker: Column) -> Column:
    """Pack the 32-bit stop sequence and tiebreaker into a bigint sort key. A struct would prevent hash aggregation."""
    return F.shiftleft(F.col("stop_sequence").cast("bigint"), 32).bitwiseOR(
        tiebreaker.cast("bigint") + 2**31
    )


def _merge_intervals(intervals: DataFrame, group_col: str) -> DataFrame:
    return intervals.groupBy("trip_id", group_col).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("observations").alias("observations"),
        F.sum("polls").alias("polls"),
        F.min_by("first_delay_seconds", "first_seen").alias("first_delay_seconds"),
        F.max_by("last_delay_seconds", "last_seen").alias("last_delay_seconds"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


def _deduplicate_reports(observations: DataFrame) -> DataFrame:
    """Keep the maximum delay per call and poll. This bounds each call's row count by one day's polls."""
    return observations.groupBy(*CALL_KEY, "ingested_at").agg(
        F.max("delay_seconds").alias("delay_seconds")
    )
