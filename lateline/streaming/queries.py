"""Named queries that run a stream to completion over a table in a data folder and return its output."""

from pyspark.sql import DataFrame, SparkSession

from lateline import schemas
from lateline.operators.messages import parse_messages
from lateline.plans.lake import Lake
from lateline.sources import dataset
from lateline.streaming import dedup, episodes, ingest, live_views, snapshots, summary


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshots as JSON messages, and return the fields read back from the topic."""
    lake = Lake.scratch(spark)
    snapshots.start_producer(
        dataset.snapshots(data_dir).stream(spark), lake.topic, lake
    ).awaitTermination()
    return parse_messages(lake.topic.read(spark)).select(*schemas.RECORD.names)


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty Bronze table, and return that table."""
    lake = Lake.scratch(spark)
    ingest.start_bronze_ingest(
        dataset.messages(data_dir).stream(spark), lake
    ).awaitTermination()
    return lake.bronze.read(spark)


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned messages from the topic into an empty Silver table, and return that table."""
    lake = Lake.scratch(spark)
    ingest.start_silver(
        dataset.messages(data_dir).stream(spark), lake
    ).awaitTermination()
    return lake.live_silver.read(spark)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze, and return its deduplicated records."""
    lake = Lake.scratch(spark)
    bronze = dataset.bronze(data_dir).stream(spark, lake.progress(dedup.UNIQUE_RECORDS))
    dedup.start_unique_records(bronze, lake).awaitTermination()
    return lake.unique_records.read(spark).select(*schemas.RECORD.names)


def stream_hour_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, and return the resulting hour mart."""
    lake = Lake.scratch(spark)
    live_views.start_hour_mart(
        dataset.messages(data_dir).stream(spark), lake
    ).awaitTermination()
    return lake.maintained(spark, live_views.HOUR_MART).read()


def stream_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver, and return the network-wide summary metrics."""
    lake = Lake.scratch(spark)
    summary.start_summary(
        dataset.silver(data_dir).stream(spark), lake
    ).awaitTermination()
    return lake.maintained(spark, summary.SUMMARY).read()


def stream_route_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay metrics per route over 15-minute windows that slide every 5 minutes."""
    lake = Lake.scratch(spark)
    live_views.start_route_windows(
        dataset.silver(data_dir).stream(spark), lake
    ).awaitTermination()
    return lake.maintained(spark, live_views.ROUTE_WINDOWS).read()


def stream_stop_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported delay for each stop and route."""
    lake = Lake.scratch(spark)
    live_views.start_stop_board(
        dataset.silver(data_dir).stream(spark), lake
    ).awaitTermination()
    return lake.maintained(spark, live_views.STOP_BOARD).read()


def stream_severe_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes of continuous severe delay for each route."""
    lake = Lake.scratch(spark)
    episodes.start_episodes(
        dataset.silver(data_dir).stream(spark), lake
    ).awaitTermination()
    return lake.maintained(spark, episodes.EPISODES).read()


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a route's mean delay in Bronze far exceeds its Silver baseline."""
    lake = Lake.scratch(spark)
    bronze = dataset.bronze(data_dir).stream(spark, lake.progress(live_views.ALERTS))
    live_views.start_alerts(
        bronze, dataset.silver(data_dir).read(spark), lake
    ).awaitTermination()
    return lake.maintained(spark, live_views.ALERTS).read()
