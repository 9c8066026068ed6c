"""Named queries over a data directory: marts, data quality checks and layer profiles."""

from pyspark.sql import DataFrame, SparkSession

from lateline.functions.delays import CATEGORIES
from lateline.operators import checks, cleaning, feed, marts, profiling, sampling
from lateline.operators.staging import stage_warehouse
from lateline.schemas import ARRIVAL_DELAYS, ID_COLUMNS
from lateline.sources import dataset


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_warehouse(dataset.warehouse(data_dir).read(spark))


def mart_delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay totals, means and rates per route, ordered by mean delay descending."""
    return marts.delay_by_route(marts.to_delay_totals(_staged(spark, data_dir)))


def mart_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay totals, means and rates per hour of day."""
    return marts.delay_by_hour(marts.to_delay_totals(_staged(spark, data_dir)))


def mart_worst_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 stop and route pairs by mean delay."""
    return marts.worst_stops(marts.to_delay_totals(_staged(spark, data_dir)))


def worst_stops_by_severe_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 stop and route pairs by severe delay rate."""
    return marts.worst_stops(
        marts.to_delay_totals(_staged(spark, data_dir)), by="severe_rate_pct"
    )


def mart_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide summary metrics as a single row."""
    return marts.delay_summary(marts.to_delay_totals(_staged(spark, data_dir)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows with a null id or category, before staging filters are applied."""
    failures = checks.find_null_rows(
        dataset.warehouse(data_dir).read(spark), [*ID_COLUMNS, "delay_category"]
    )
    return failures.select(
        "column_name", *ID_COLUMNS, "stop_sequence", "delay_category", "ingested_at"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations in the warehouse."""
    key_columns = ["trip_id", "stop_id", "stop_sequence", "ingested_at"]
    return checks.find_duplicate_keys(
        dataset.warehouse(data_dir).read(spark), key_columns
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged delay categories outside the four accepted values."""
    return checks.find_unaccepted_values(
        _staged(spark, data_dir), "delay_category", CATEGORIES
    )


def check_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged minutes, categories and flags that are inconsistent with ``delay_seconds``."""
    return cleaning.find_derived_column_mismatches(_staged(spark, data_dir))


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the decode status and content counts of each snapshot."""
    return feed.describe_snapshots(
        feed.decode_snapshots(dataset.snapshots(data_dir).read(spark))
    )


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested feeds to one record per trip and stop."""
    return feed.flatten_feeds(dataset.feeds_table(data_dir, ARRIVAL_DELAYS).read(spark))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule keeps and drops between Bronze and staging."""
    return cleaning.count_rows_after_each_rule(dataset.bronze(data_dir).read(spark))


def observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze observations and flag those with conflicting duplicates."""
    return cleaning.deduplicate_observations(dataset.bronze(data_dir).read(spark))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per delay category in Bronze, Silver and the warehouse."""
    layers = {
        "bronze": dataset.bronze,
        "silver": dataset.silver,
        "warehouse": dataset.warehouse,
    }
    return profiling.count_by_category(
        {name: table(data_dir).read(spark) for name, table in layers.items()}
    )


def delayed_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and non-delayed Silver rows."""
    return profiling.count_by_delayed_flag(dataset.silver(data_dir).read(spark))


def delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and quartiles of Silver delays, in minutes."""
    return profiling.compute_delay_quartiles(dataset.silver(data_dir).read(spark))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary Bronze rows."""
    return profiling.preview(dataset.bronze(data_dir).read(spark))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and distinct values in each Bronze column."""
    return profiling.profile_columns(dataset.bronze(data_dir).read(spark))


def export_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% sample of Silver, stratified by route and category, for a small warehouse."""
    return sampling.stratified_sample(
        dataset.silver(data_dir).read(spark), ["route_id", "delay_category"]
    )
