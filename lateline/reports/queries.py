"""Named queries over a data directory: feed health, route reports, dashboard tables and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from lateline.operators import sketches
from lateline.plans import increments
from lateline.plans.lake import Lake
from lateline.reports import dashboard, feed_health, feed_rules, routes
from lateline.schemas import BOTH_DELAYS
from lateline.sources import dataset


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each poll and the number of polls missed before it."""
    return feed_health.compute_poll_sizes_and_gaps(dataset.silver(data_dir).read(spark))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly ingestion lag from poll to topic."""
    return feed_health.compute_ingest_lag(dataset.bronze(data_dir).read(spark))


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose metrics were restated by rows arriving after the hour ended."""
    return feed_health.find_restated_hours(dataset.bronze(data_dir).read(spark))


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots that are byte-for-byte duplicates of an earlier one."""
    return feed_health.find_duplicate_snapshots(dataset.snapshots(data_dir).read(spark))


def route_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw spellings of each normalized route ID."""
    return feed_health.audit_route_spellings(dataset.bronze(data_dir).read(spark))


def arrival_coverage_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often arrivals are missing per route and the resulting bias in mean delay."""
    return feed_health.compute_arrival_coverage(
        dataset.feeds_table(data_dir, BOTH_DELAYS).read(spark)
    )


def feed_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily violation counts for each GTFS-Realtime rule."""
    return feed_rules.count_rule_violations(dataset.feeds_table(data_dir).read(spark))


def route_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's daily delay rate, rolling 7-day rate and rate one week earlier."""
    return routes.compute_daily_trend(dataset.silver(data_dir).read(spark))


def route_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's daily mean delay, flagging days far above its baseline."""
    return routes.detect_daily_anomalies(dataset.silver(data_dir).read(spark))


def route_weekly_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly route ranks by mean delay and their week-over-week change."""
    return routes.compute_weekly_ranks(dataset.silver(data_dir).read(spark))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact delay percentiles per route."""
    return routes.compute_delay_percentiles(dataset.silver(data_dir).read(spark))


def worst_stops_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stops with the highest mean delay on each route."""
    return routes.rank_worst_stops_per_route(dataset.silver(data_dir).read(spark))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay metrics by local weekday and hour."""
    return dashboard.build_weekly_heatmap(dataset.silver(data_dir).read(spark))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation count and cumulative share per one-minute delay bucket."""
    return dashboard.build_delay_histogram(dataset.silver(data_dir).read(spark))


def delay_drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subtotals at five aggregation levels, from the network down to a route's stops."""
    return dashboard.compute_drilldown_totals(dataset.silver(data_dir).read(spark))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct ID counts per day, per week and overall by merging stored daily sketches."""
    lake = Lake.scratch(spark)
    increments.merge_daily_sketches(
        dataset.silver(data_dir).read(spark), "silver", lake
    )
    return sketches.distinct_ids_by_period(
        lake.maintained(spark, increments.DAILY_SKETCHES).read()
    )


def approx_stop_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail delays per stop."""
    return sketches.estimate_stop_percentiles(dataset.silver(data_dir).read(spark))


def approx_severe_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops where severe delays are most frequent, estimated in fixed memory."""
    return sketches.find_severe_hotspots(dataset.silver(data_dir).read(spark))
