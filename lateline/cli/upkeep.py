"""Commands for lake maintenance and incremental updates between full rebuilds."""

from dataclasses import replace

from pyspark.sql import DataFrame

from lateline.cli.options import (
    KAFKA_OPTIONS,
    LAKE_OPTIONS,
    SOURCE_OPTIONS,
    TRIGGER_OPTIONS,
    Context,
)
from lateline.operators.staging import stage_silver
from lateline.plans import compaction, increments, migration, quarantines
from lateline.sources.archive import SnapshotArchive
from lateline.sources.file_table import FileTable
from lateline.streaming import dedup, episodes, ingest, live_views, summary
from lateline.streaming.runner import monitor_stream
from lateline.streaming.snapshots import start_backfill

_MEGABYTE = 1024 * 1024


def backfill(context: Context) -> None:
    """Load archived snapshot files directly into Bronze, skipping those already loaded."""
    monitor_stream(
        start_backfill(
            SnapshotArchive(context.options.archive).stream(context.spark), context.lake
        )
    )


def compact(context: Context) -> None:
    """Compact new small files in Bronze into larger ones, by arrival date."""
    compaction.compact_bronze(
        context.spark, context.lake.bronze, context.options.target_mb * _MEGABYTE
    )


def quarantine_messages(context: Context) -> None:
    """Quarantine the topic's invalid messages with their raw bytes and failure reason."""
    quarantines.quarantine_messages(
        context.topic(context.source).read(context.spark), context.lake
    )


def quarantine_rejects(context: Context) -> None:
    """Quarantine the Bronze rows dropped during cleaning, with the rejection reason."""
    quarantines.quarantine_rejects(
        context.source.bronze.read(context.spark), context.lake
    )


def append_silver(context: Context) -> None:
    """Clean an increment of Bronze rows and append it to Silver, unless it is already loaded."""
    increment_df = _read_increment(context, context.lake.bronze.streamed)
    increments.append_to_silver(increment_df, context.options.name, context.lake)


def merge(context: Context) -> None:
    """Merge an increment of Silver rows into the latest delays, the route mart and the daily sketches."""
    increment_df = _read_increment(context, context.lake.silver)
    name = context.options.name
    lake = context.lake
    increments.merge_latest_delays(increment_df, lake)
    increments.merge_route_mart(stage_silver(increment_df), name, lake)
    increments.merge_daily_sketches(increment_df, name, lake)


def migrate(context: Context) -> None:
    """Copy Bronze and Silver from the source into this lake, converting to its format, and verify both."""
    migration.migrate_lake(context.spark, context.source, context.lake)


def live(context: Context) -> None:
    """Run the streaming query that keeps one table up to date."""
    start_query, *readers = _LIVE_TABLES[context.options.table]
    monitor_stream(
        start_query(
            *(reader(context) for reader in readers), context.lake, context.every
        )
    )


def _read_increment(context: Context, template_table: FileTable) -> DataFrame:
    return replace(template_table, path=context.options.increment).read(context.spark)


def _read_bronze_stream(context: Context) -> DataFrame:
    """Stream all of Bronze. The lake's own table can be streamed while still empty."""
    if not context.options.source:
        context.lake.bronze.streamed.create(context.spark)
    return context.source.bronze.stream(
        context.spark, context.lake.progress(context.options.table)
    )


def _read_silver_stream(context: Context) -> DataFrame:
    """Stream Silver from ``--source`` if set, otherwise the lake's live Silver: a rebuilt table cannot be streamed."""
    if context.options.source:
        return context.source.silver.stream(context.spark)
    context.lake.live_silver.create(context.spark)
    return context.lake.live_silver.stream(context.spark)


# Maps each live table to the function that starts its streaming query, followed by that function's input readers.
_LIVE_TABLES = {
    "silver": (ingest.start_silver, Context.messages),
    dedup.UNIQUE_RECORDS: (dedup.start_unique_records, _read_bronze_stream),
    live_views.HOUR_MART: (live_views.start_hour_mart, Context.messages),
    summary.SUMMARY: (summary.start_summary, _read_silver_stream),
    live_views.ROUTE_WINDOWS: (live_views.start_route_windows, _read_silver_stream),
    live_views.STOP_BOARD: (live_views.start_stop_board, _read_silver_stream),
    live_views.ALERTS: (live_views.start_alerts, _read_bronze_stream, Context.silver),
    episodes.EPISODES: (episodes.start_episodes, _read_silver_stream),
}

_INCREMENT_OPTIONS = {
    "increment": dict(metavar="PATH", help="the file or folder with the new rows"),
    "--name": dict(
        required=True,
        help="identifies the increment, so that offering it again changes nothing",
    ),
}
_TARGET_MB = compaction.TARGET_FILE_BYTES // _MEGABYTE

COMMANDS = {
    backfill: LAKE_OPTIONS
    | {"archive": dict(metavar="DIR", help="the folder of raw snapshot files")},
    compact: LAKE_OPTIONS
    | {
        "--target-mb": dict(
            type=int, default=_TARGET_MB, help="file size (default: %(default)s)"
        )
    },
    quarantine_messages: LAKE_OPTIONS | SOURCE_OPTIONS | KAFKA_OPTIONS,
    quarantine_rejects: LAKE_OPTIONS | SOURCE_OPTIONS,
    append_silver: LAKE_OPTIONS | _INCREMENT_OPTIONS,
    merge: LAKE_OPTIONS | _INCREMENT_OPTIONS,
    migrate: LAKE_OPTIONS
    | {"source": dict(metavar="DIR", help="the lake or data folder to copy")},
    live: LAKE_OPTIONS
    | SOURCE_OPTIONS
    | KAFKA_OPTIONS
    | TRIGGER_OPTIONS
    | {"table": dict(choices=list(_LIVE_TABLES))},
}
