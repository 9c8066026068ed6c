"""Gold layer: the staging view, the four marts built from it, and their data quality checks."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline.functions.delays import CATEGORIES
from lateline.operators import marts
from lateline.operators.checks import (
    ACCEPTED_VALUES,
    ERROR,
    NOT_NULL,
    PASS,
    UNIQUE,
    WARN,
    Check,
    build_check_report,
)
from lateline.operators.staging import build_staging_sql
from lateline.session import run_concurrently
from lateline.sources.catalog import CatalogSchema, WarehouseTable
from lateline.sources.scratch import materialize

log = logging.getLogger(__name__)

STAGING_VIEW = "staging_view"
BY_ROUTE = "mart_delay_by_route"
BY_HOUR = "mart_delay_by_hour"
WORST_STOPS = "mart_worst_stops"
SUMMARY = "mart_delay_summary"
CHECK_REPORT = "check_report"

# Maps each mart to the column that counts the staging rows aggregated into each mart row.
MARTS = {
    BY_ROUTE: "total_stops",
    BY_HOUR: "total_stops",
    WORST_STOPS: "total_observations",
    SUMMARY: "total_records",
}

# Data quality checks. An unknown category is a warning; every other failure is an error.
CHECKS = (
    Check(STAGING_VIEW, "trip_id", NOT_NULL),
    Check(STAGING_VIEW, "route_id", NOT_NULL),
    Check(STAGING_VIEW, "stop_id", NOT_NULL),
    Check(STAGING_VIEW, "delay_category", NOT_NULL),
    Check(STAGING_VIEW, "delay_category", ACCEPTED_VALUES, WARN, CATEGORIES),
    Check(BY_ROUTE, "route_id", NOT_NULL),
    Check(BY_ROUTE, "route_id", UNIQUE),
    Check(BY_HOUR, "hour_of_day", NOT_NULL),
    Check(BY_HOUR, "hour_of_day", UNIQUE),
    Check(WORST_STOPS, "stop_id", NOT_NULL),
)


def publish_staging(
    spark: SparkSession, warehouse: WarehouseTable, gold: CatalogSchema
) -> DataFrame:
    """Create the staging view over the warehouse table and return it as a DataFrame."""
    gold.create(spark)
    gold.publish_view(spark, STAGING_VIEW, build_staging_sql(warehouse.qualified_name))
    return gold.read(spark, STAGING_VIEW)


def build_gold(
    spark: SparkSession, warehouse: WarehouseTable, gold: CatalogSchema
) -> None:
    """Publish the staging view and overwrite the four marts, which share a single scan of that view."""
    pre_aggregated_df = materialize(
        marts.pre_aggregate(
            marts.to_delay_totals(publish_staging(spark, warehouse, gold))
        )
    )
    subtotals_df = pre_aggregated_df.filter(F.col("trip_id").isNull())
    mart_dfs = {
        BY_ROUTE: marts.delay_by_route(subtotals_df),
        BY_HOUR: marts.delay_by_hour(subtotals_df),
        WORST_STOPS: marts.worst_stops(subtotals_df),
        SUMMARY: marts.delay_summary(pre_aggregated_df),
    }
    run_concurrently(
        spark, *(partial(gold.publish_table, df, name) for name, df in mart_dfs.items())
    )
    log.info("published %s and %d marts in %s", STAGING_VIEW, len(mart_dfs), gold.name)


def attach_gold(
    spark: SparkSession, warehouse: WarehouseTable, gold: CatalogSchema
) -> None:
    """Register an existing Gold build in this session, for non-persistent catalogs."""
    if not spark.catalog.tableExists(gold.qualified(STAGING_VIEW)):
        warehouse.attach(spark)
        publish_staging(spark, warehouse, gold)
        for name in MARTS:
            gold.declare_table(spark, name)


def describe_gold(spark: SparkSession, gold: CatalogSchema) -> DataFrame:
    """Return each published model's type (view or table), row count and number of underlying staging rows."""

    def describe_model(name: str, count_column: Column | str) -> DataFrame:
        is_view = spark.catalog.getTable(gold.qualified(name)).tableType == "VIEW"
        return gold.read(spark, name).agg(
            F.lit(name).alias("model"),
            F.lit("view" if is_view else "table").alias("kind"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(count_column), F.lit(0)).alias("observations"),
        )

    count_columns = {STAGING_VIEW: F.lit(1)} | MARTS
    return reduce(
        DataFrame.unionByName,
        (describe_model(name, column) for name, column in count_columns.items()),
    )


def check_gold(
    spark: SparkSession, gold: CatalogSchema, checks: Sequence[Check] = CHECKS
) -> bool:
    """Run all checks, write the report to the Gold schema, and return True if it contains no errors."""
    models = {
        name: gold.read(spark, name) for name in {check.model for check in checks}
    }
    gold.publish_table(build_check_report(models, checks), CHECK_REPORT)
    failed_checks = (
        gold.read(spark, CHECK_REPORT).filter(F.col("status") != PASS).collect()
    )
    for row in failed_checks:
        level = logging.ERROR if row.status == ERROR else logging.WARNING
        log.log(
            level,
            "%s.%s fails %s %d times",
            row.model,
            row.column_name,
            row.check_name,
            row.failures,
        )
    log.info("%d of %d checks pass", len(checks) - len(failed_checks), len(checks))
    return all(row.status != ERROR for row in failed_checks)
