"""Migrate Bronze and Silver to a lake with a different storage format."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline.plans.lake import Lake
from lateline.plans.loads import verify_load
from lateline.session import run_concurrently

log = logging.getLogger(__name__)

_ROWS_PER_TASK = 250_000


def migrate_lake(spark: SparkSession, source: Lake, target: Lake) -> None:
    """Copy Bronze and Silver to a new lake without a shuffle, and reconcile row counts against the source.

    Bronze is loaded as a single named backfill, so the target's own ingest stream can start alongside it and
    reruns are idempotent. The source is not modified; stop its writers first, or reconciliation will fail.
    """

    def copy_bronze() -> int:
        source_df = source.bronze.read(spark)
        target.bronze.backfilled.append_once(source_df, "migration")
        return verify_load(
            source_df,
            target.bronze.backfilled.read(spark),
            target.bronze.backfilled.path,
        )

    def copy_silver() -> int:
        source_df = source.silver.read(spark)
        return target.silver.overwrite(
            source_df,
            lambda written_df: verify_load(source_df, written_df, target.silver.path),
        )

    bronze_count, silver_count = run_concurrently(spark, copy_bronze, copy_silver)
    log.info(
        "%s holds %d Bronze and %d Silver rows of %s",
        target.root,
        bronze_count,
        silver_count,
        source.root,
    )


def compute_daily_control_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Compute control totals per layer and date, to detect missing, duplicated or altered rows between two lakes."""

    def compute_layer_totals(
        layer: str, df: DataFrame, timestamp_column: str
    ) -> DataFrame:
        # Repartition first: nearly all rows are distinct, so map-side aggregation would hold a whole file split in memory.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(df.count() / _ROWS_PER_TASK),
        )
        distinct_df = (
            df.repartition(num_partitions, *df.columns).groupBy(*df.columns).count()
        )
        return distinct_df.groupBy(
            F.lit(layer).alias("layer"),
            F.col(timestamp_column).cast("date").alias("row_date"),
        ).agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("trip_id").alias("trips"),
            F.sum(F.col("count") * F.col("delay_seconds")).alias("delay_seconds_sum"),
            F.max(timestamp_column).alias("last_time"),
        )

    bronze_totals_df = compute_layer_totals(
        "bronze", lake.bronze.read(spark), "kafka_timestamp"
    )
    return bronze_totals_df.unionByName(
        compute_layer_totals("silver", lake.silver.read(spark), "ingested_at")
    )
