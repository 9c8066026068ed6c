"""Commands that run the pipeline stages from the feed to the validated marts, individually or in sequence."""

from lateline.cli.options import (
    ARCHIVE_OPTIONS,
    KAFKA_OPTIONS,
    LAKE_OPTIONS,
    SOURCE_OPTIONS,
    TRIGGER_OPTIONS,
    Context,
)
from lateline.plans import flows, gold, loads
from lateline.streaming.ingest import start_bronze_ingest
from lateline.streaming.runner import monitor_stream
from lateline.streaming.snapshots import start_producer


def produce(context: Context) -> None:
    """Publish one JSON message per trip and stop for every feed snapshot that lands."""
    monitor_stream(
        start_producer(
            context.snapshots(),
            context.topic(context.lake),
            context.lake,
            context.every,
        )
    )


def ingest(context: Context) -> None:
    """Append the topic's messages to Bronze, resuming from the last checkpoint."""
    monitor_stream(start_bronze_ingest(context.messages(), context.lake, context.every))


def clean(context: Context) -> None:
    """Rebuild Silver from all of Bronze, and verify it."""
    loads.rebuild_silver(context.source.bronze.read(context.spark), context.lake.silver)


def export(context: Context) -> None:
    """Overwrite the warehouse table with all of Silver, and verify the load."""
    loads.reload_warehouse(context.silver(), context.lake.warehouse)


def build(context: Context) -> None:
    """Publish the staging view over the warehouse table, and rebuild the four marts."""
    context.lake.warehouse.attach(context.spark)
    gold.build_gold(context.spark, context.lake.warehouse, context.lake.gold)


def check(context: Context) -> bool:
    """Run data quality checks on the view and the marts. Errors fail the command; warnings do not."""
    spark, lake = context.spark, context.lake
    gold.attach_gold(spark, lake.warehouse, lake.gold)
    passed = gold.check_gold(spark, lake.gold)
    lake.gold.read(spark, gold.CHECK_REPORT).orderBy("model", "column_name").show(
        len(gold.CHECKS), truncate=False
    )
    return passed


def refresh(context: Context) -> bool:
    """Run the scheduled batch job: clean, export, build and check."""
    return flows.refresh_gold(context.source.bronze.read(context.spark), context.lake)


def run_all(context: Context) -> bool:
    """Run the full pipeline on the landed snapshots: produce, ingest and refresh."""
    return flows.run_from_feed(
        context.snapshots(), context.topic(context.lake), context.lake
    )


COMMANDS = {
    produce: LAKE_OPTIONS
    | SOURCE_OPTIONS
    | ARCHIVE_OPTIONS
    | KAFKA_OPTIONS
    | TRIGGER_OPTIONS,
    ingest: LAKE_OPTIONS | SOURCE_OPTIONS | KAFKA_OPTIONS | TRIGGER_OPTIONS,
    clean: LAKE_OPTIONS | SOURCE_OPTIONS,
    export: LAKE_OPTIONS | SOURCE_OPTIONS,
    build: LAKE_OPTIONS,
    check: LAKE_OPTIONS,
    refresh: LAKE_OPTIONS | SOURCE_OPTIONS,
    run_all: LAKE_OPTIONS | SOURCE_OPTIONS | ARCHIVE_OPTIONS | KAFKA_OPTIONS,
}
