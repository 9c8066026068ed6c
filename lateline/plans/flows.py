"""Run the pipeline stages in order. Each reads the previous stage's output, and an exception aborts the flow.

Every stage either overwrites its output or resumes from a checkpoint, so a failed flow can be
recovered by rerunning it.
"""

from pyspark.sql import DataFrame

from lateline.plans.gold import build_gold, check_gold
from lateline.plans.lake import Lake
from lateline.plans.loads import rebuild_silver, reload_warehouse
from lateline.sources.topic import Topic
from lateline.streaming.ingest import start_bronze_ingest
from lateline.streaming.snapshots import start_producer


def refresh_gold(bronze_df: DataFrame, lake: Lake) -> bool:
    """Rebuild the marts from Bronze and return True if no check reports an error. They stay published either way."""
    spark = bronze_df.sparkSession
    rebuild_silver(bronze_df, lake.silver)
    reload_warehouse(lake.silver.read(spark), lake.warehouse)
    build_gold(spark, lake.warehouse, lake.gold)
    return check_gold(spark, lake.gold)


def run_from_feed(snapshots_df: DataFrame, topic: Topic, lake: Lake) -> bool:
    """Stream unprocessed snapshots through the topic into Bronze, then run ``refresh_gold``."""
    spark = snapshots_df.sparkSession
    start_producer(snapshots_df, topic, lake).awaitTermination()
    start_bronze_ingest(topic.stream(spark), lake).awaitTermination()
    return refresh_gold(lake.bronze.read(spark), lake)
