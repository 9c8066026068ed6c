"""Feed and ingestion health reports: missed polls, stale snapshots, ingest lag and data quality issues."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateline.functions.identifiers import has_trip_id, normalize_route
from lateline.functions.ratios import percent
from lateline.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    parse_iso,
    seconds_between,
    start_of_hour,
)
from lateline.operators.cleaning import is_valid_record
from lateline.operators.feed import explode_stop_updates
from lateline.operators.hot_groups import compute_exact_quantiles, with_group_totals
from lateline.sources.scratch import materialize


def compute_poll_sizes_and_gaps(
    silver_df: DataFrame, poll_interval_seconds: int = 60
) -> DataFrame:
    """Return each poll's record, trip and route counts, the gap since the previous poll and the missed poll count.

    The window is partitioned by day. Each day's first poll gets its predecessor from a separate daily aggregate.
    """
    poll_time = F.col("ingested_at")
    sizes_df = (
        silver_df.filter(poll_time.isNotNull())
        .groupBy(poll_time)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("trip_id").alias("trips"),
            F.count_distinct("route_id").alias("routes"),
        )
    )
    polls_df = materialize(sizes_df).withColumn("day", poll_time.cast("date"))
    daily_df = polls_df.groupBy("day").agg(
        F.lag(F.max(poll_time)).over(Window.orderBy("day")).alias("last_before_day")
    )
    previous_poll_time = F.coalesce(
        F.lag(poll_time).over(Window.partitionBy("day").orderBy(poll_time)),
        "last_before_day",
    )
    gaps_df = polls_df.join(daily_df, "day").select(
        *sizes_df.columns,
        seconds_between(previous_poll_time, poll_time).alias("gap_seconds"),
    )
    missed_polls = F.floor(F.col("gap_seconds") / poll_interval_seconds) - 1
    return gaps_df.withColumn(
        "missed_polls", F.when(missed_polls < 0, 0).otherwise(missed_polls)
    )


def compute_ingest_lag(
    bronze_df: DataFrame, slow_threshold_seconds: int = 30
) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum poll-to-topic lag for each poll hour."""
    arrivals_df = _with_poll_time(
        bronze_df.groupBy("ingested_at", "kafka_timestamp").count()
    )
    lag_micros = micros_between(F.col("polled_at"), F.col("kafka_timestamp")).alias(
        "value"
    )
    counts_df = materialize(
        arrivals_df.groupBy("hour_start", lag_micros).agg(F.sum("count").alias("count"))
    )
    counts_df = counts_df.dropna(subset="hour_start")
    is_slow = F.col("value") > slow_threshold_seconds * MICROS_PER_SECOND
    totals_df = counts_df.groupBy("hour_start").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_slow, F.col("count")).otherwise(0)).alias("slow_rows"),
        F.max("value").alias("max"),
    )
    probabilities = {"p50": Fraction(50, 100), "p99": Fraction(99, 100)}
    quantiles_df = compute_exact_quantiles(
        counts_df, ["hour_start"], probabilities, band_width=MICROS_PER_SECOND
    )
    lag_columns = [
        (F.col(name) / MICROS_PER_SECOND).alias(f"{name}_lag_seconds")
        for name in (*probabilities, "max")
    ]
    return totals_df.join(quantiles_df, "hour_start").select(
        "hour_start", "row_count", "slow_rows", *lag_columns
    )


def find_restated_hours(bronze_df: DataFrame) -> DataFrame:
    """Return poll hours with late-arriving rows, and their mean delay before and after including those rows."""
    valid_df = bronze_df.filter(is_valid_record() & has_trip_id())
    arrivals_df = valid_df.groupBy(
        "ingested_at", start_of_hour(F.col("kafka_timestamp")).alias("arrival_hour")
    ).agg(
        F.count("*").alias("rows"),
        F.sum("delay_seconds").alias("seconds"),
        F.max("kafka_timestamp").alias("last_arrival"),
    )
    is_late = F.col("arrival_hour") > F.col("hour_start")
    row_count = F.col("rows")
    delay_sum = F.col("seconds")
    rows_at_close = F.sum(F.when(~is_late, row_count).otherwise(0))
    hourly_df = (
        _with_poll_time(arrivals_df)
        .groupBy("hour_start")
        .agg(
            rows_at_close.alias("rows_at_close"),
            F.sum(F.when(is_late, row_count)).alias("late_rows"),
            F.try_divide(F.sum(F.when(~is_late, delay_sum)), rows_at_close).alias(
                "avg_seconds_at_close"
            ),
            (F.sum(delay_sum) / F.sum(row_count)).alias("avg_seconds_restated"),
            F.max("last_arrival").alias("last_arrival"),
        )
    )
    # Rows with an unparseable timestamp never count as late, so this filter also drops their group.
    return hourly_df.filter(F.col("late_rows") > 0)


def find_duplicate_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return snapshots that duplicate an earlier one's content, with the original's ID and the time since its fetch.

    Payloads are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    digests_df = snapshots_df.filter(F.octet_length("content") > 0).select(
        "snapshot_id",
        "fetched_at",
        F.octet_length("content").cast("bigint").alias("content_bytes"),
        F.sha2("content", 256).alias("digest"),
    )
    earliest_aggregate = (F.min, F.struct("fetched_at", "snapshot_id"))
    with_original_df = with_group_totals(
        materialize(digests_df), ["digest"], "snapshot_id", original=earliest_aggregate
    )
    return with_original_df.filter(
        F.col("snapshot_id") != F.col("original.snapshot_id")
    ).select(
        "snapshot_id",
        "fetched_at",
        F.col("original.snapshot_id").alias("original_id"),
        seconds_between(F.col("original.fetched_at"), F.col("fetched_at")).alias(
            "stale_seconds"
        ),
        "content_bytes",
    )


def audit_route_spellings(bronze_df: DataFrame) -> DataFrame:
    """Return each raw route ID with its normalized ID and its percentage of that route's rows."""
    by_raw_route = bronze_df.dropna(subset="route_id").groupBy(
        F.col("route_id").alias("raw_route_id")
    )
    spellings_df = by_raw_route.agg(F.count("*").alias("row_count")).withColumn(
        "route_id", normalize_route(F.col("raw_route_id"))
    )
    aggregates = {
        "spellings": (F.sum, F.lit(1)),
        "route_rows": (F.sum, F.col("row_count")),
    }
    share_pct = percent(F.col("row_count"), F.col("route_rows"))
    return with_group_totals(
        spellings_df, ["route_id"], "raw_route_id", **aggregates
    ).select(
        "raw_route_id",
        "route_id",
        "row_count",
        "spellings",
        share_pct.alias("share_pct"),
    )


def compute_arrival_coverage(feeds_df: DataFrame) -> DataFrame:
    """Count stop updates with an arrival delay per route, and compare mean delay with and without filling nulls with 0."""
    arrival_delay = F.col("stop.arrival.delay")
    departure_delay = F.col("stop.departure.delay")
    counts = {
        "stop_updates": F.count("*"),
        "with_arrival": F.count(arrival_delay),
        "departure_only": F.count_if(
            arrival_delay.isNull() & departure_delay.isNotNull()
        ),
        "without_delay": F.count_if(arrival_delay.isNull() & departure_delay.isNull()),
    }
    route_id = normalize_route(F.coalesce("trip.route_id", F.lit(""))).alias("route_id")
    return (
        explode_stop_updates(feeds_df.select("entity"))
        .groupBy(route_id)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.avg(F.coalesce(arrival_delay, F.lit(0))).alias("avg_seconds_published"),
            F.avg(arrival_delay).alias("avg_seconds_reported"),
        )
    )


def _with_poll_time(arrivals_df: DataFrame) -> DataFrame:
    """Add ``polled_at`` and ``hour_start``. A poll's rows share one timestamp string, so it is parsed after grouping."""
    parsed_df = arrivals_df.withColumn("polled_at", parse_iso(F.col("ingested_at")))
    return parsed_df.withColumn("hour_start", start_of_hour(F.col("polled_at")))
