"""Named queries that run a batch job on a data folder, write to a scratch lake and return the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline.operators.checks import reconcile
from lateline.operators.staging import stage_silver, stage_warehouse, to_export
from lateline.plans import flows, gold, increments, loads, migration, quarantines
from lateline.plans.lake import Lake
from lateline.sources import dataset
from lateline.sources.catalog import WarehouseTable
from lateline.sources.scratch import materialize


def _register_external_warehouse(
    spark: SparkSession, data_dir: str, lake: Lake
) -> WarehouseTable:
    """Register the warehouse data in ``data_dir`` as an external table, avoiding a copy for read-only jobs."""
    table = WarehouseTable(
        lake.warehouse.schema, location=dataset.warehouse(data_dir).path
    )
    table.attach(spark)
    return table


def _create_lake_with_warehouse_copy(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with a copy of the warehouse data in ``data_dir``, for jobs that overwrite it."""
    lake = Lake.scratch(spark)
    lake.warehouse.replace_rows(dataset.warehouse(data_dir).read(spark))
    return lake


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the partitioned Silver table from all Bronze rows and return it."""
    silver = Lake.scratch(spark).silver
    loads.rebuild_silver(dataset.bronze(data_dir).read(spark), silver)
    return silver.read(spark)


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the warehouse table with Silver and return the reloaded table."""
    warehouse = _create_lake_with_warehouse_copy(spark, data_dir).warehouse
    loads.reload_warehouse(dataset.silver(data_dir).read(spark), warehouse)
    return warehouse.read(spark)


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between Silver and the warehouse table, before and after a reload."""
    warehouse = _create_lake_with_warehouse_copy(spark, data_dir).warehouse
    silver_df = dataset.silver(data_dir).read(spark)

    def compare_counts(phase: str) -> DataFrame:
        return reconcile(silver_df, warehouse.read(spark)).select(
            F.lit(phase).alias("phase"), "*"
        )

    before_df = materialize(compare_counts("before"))
    warehouse.replace_rows(to_export(silver_df))
    return before_df.unionByName(compare_counts("after"))


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the filtered, typed view of the warehouse table and return its rows."""
    lake = Lake.scratch(spark)
    return gold.publish_staging(
        spark, _register_external_warehouse(spark, data_dir, lake), lake.gold
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view and the four marts, and return their row counts."""
    lake = Lake.scratch(spark)
    gold.build_gold(
        spark, _register_external_warehouse(spark, data_dir, lake), lake.gold
    )
    return gold.describe_gold(spark, lake.gold)


def gold_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and return the results of its ten data quality checks."""
    lake = Lake.scratch(spark)
    gold.build_gold(
        spark, _register_external_warehouse(spark, data_dir, lake), lake.gold
    )
    gold.check_gold(spark, lake.gold)
    return lake.gold.read(spark, gold.CHECK_REPORT)


def bronze_to_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch stages from Bronze through the Gold checks, and return the published route mart."""
    lake = Lake.scratch(spark)
    flows.refresh_gold(dataset.bronze(data_dir).read(spark), lake)
    return lake.gold.read(spark, gold.BY_ROUTE)


def feed_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from the binary snapshots through the Gold checks, and return the published summary."""
    lake = Lake.scratch(spark)
    flows.run_from_feed(dataset.snapshots(data_dir).stream(spark), lake.topic, lake)
    return lake.gold.read(spark, gold.SUMMARY)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's invalid messages with their raw payload, and return the failure reason for each."""
    return quarantines.quarantine_messages(
        dataset.messages(data_dir).read(spark), Lake.scratch(spark)
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Bronze rows rejected during cleaning, and return them with their rejection reasons."""
    return quarantines.quarantine_rejects(
        dataset.bronze(data_dir).read(spark), Lake.scratch(spark)
    )


def route_mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route mart from the warehouse, merge Silver into it and return the result."""
    lake = Lake.scratch(spark)
    increments.merge_route_mart(
        stage_warehouse(dataset.warehouse(data_dir).read(spark)), "warehouse", lake
    )
    increments.merge_route_mart(
        stage_silver(dataset.silver(data_dir).read(spark)), "silver", lake
    )
    return increments.read_route_mart(spark, lake)


def lake_format_migration(
    spark: SparkSession, data_dir: str, table_format: str = "orc"
) -> DataFrame:
    """Migrate Bronze and Silver to a lake in another format, and return its control totals by layer and date."""
    target = Lake.scratch(spark, table_format)
    migration.migrate_lake(spark, Lake(data_dir), target)
    return migration.compute_daily_control_totals(spark, Lake(target.root))
