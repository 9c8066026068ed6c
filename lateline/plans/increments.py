"""Incremental table updates. All are idempotent: replaying an increment has no effect."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lateline.operators import marts, sketches
from lateline.operators.cleaning import to_silver
from lateline.operators.observations import (
    CALL_KEY,
    get_latest_per_call,
    filter_sequenced_observations,
)
from lateline.plans.lake import Lake
from lateline.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

LATEST_DELAYS = "latest_delays"
ROUTE_MART = "route_mart"
DAILY_SKETCHES = "daily_sketches"


def append_to_silver(
    bronze_increment_df: DataFrame, increment_id: str, lake: Lake
) -> bool:
    """Clean new Bronze rows and append them to Silver. Return True if the increment was new."""
    appended = lake.silver.append_once(to_silver(bronze_increment_df), increment_id)
    log.info(
        "increment %r %s",
        increment_id,
        "appended to Silver" if appended else "is already in Silver",
    )
    return appended


def merge_latest_delays(silver_increment_df: DataFrame, lake: Lake) -> None:
    """Upsert new Silver rows into the table of the latest reported delay per stop call.

    The latest record is kept, whether existing or incoming, so increments can arrive out of order or be replayed.
    Only the poll date partitions present in the increment are read and rewritten.
    """
    table = lake.maintained(
        silver_increment_df.sparkSession, LATEST_DELAYS, day_of="poll_date"
    )
    merged_dates = table.merge(
        _get_latest_delays(filter_sequenced_observations(silver_increment_df)),
        lambda existing_df, new_df: _get_latest_delays(existing_df.unionByName(new_df)),
    )
    log.info("merged %d poll dates into %s", len(merged_dates), table)


def merge_route_mart(
    staged_increment_df: DataFrame, increment_id: str, lake: Lake
) -> bool:
    """Merge new staging rows into the route mart. Return True if the increment was new.

    The mart is stored with its underlying integer totals, so the result matches a full rebuild without
    rereading historical rows.
    """
    table = lake.maintained(staged_increment_df.sparkSession, ROUTE_MART)
    return _merge_idempotently(
        table,
        _aggregate_route_totals(marts.to_delay_totals(staged_increment_df)),
        increment_id,
        _aggregate_route_totals,
    )


def read_route_mart(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the mart maintained by ``merge_route_mart``, with the standard route mart columns and ordering."""
    return marts.delay_by_route(lake.maintained(spark, ROUTE_MART).read())


def merge_daily_sketches(
    silver_increment_df: DataFrame, increment_id: str, lake: Lake
) -> bool:
    """Merge new Silver rows into the daily ID sketches. Return True if the increment was new."""
    table = lake.maintained(silver_increment_df.sparkSession, DAILY_SKETCHES)
    return _merge_idempotently(
        table,
        sketches.build_daily_id_sketches(silver_increment_df),
        increment_id,
        sketches.one_sketch_per_day,
    )


def _merge_idempotently(
    table: VersionedTable,
    totals: DataFrame,
    increment_id: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> bool:
    """Merge the totals and record the increment ID in the same commit, so a replay is not double-counted."""
    merged_ids = table.notes().get("increments", [])
    if increment_id in merged_ids:
        log.info("increment %r is already in %s", increment_id, table)
        return False
    table.merge(
        totals,
        lambda existing_df, new_df: aggregate_fn(existing_df.unionByName(new_df)),
        {"increments": [*merged_ids, increment_id]},
    )
    log.info("increment %r merged into %s", increment_id, table)
    return True


def _aggregate_route_totals(totals: DataFrame) -> DataFrame:
    return marts.roll_up(totals, "route_id").select("*", *marts.route_metrics())


def _get_latest_delays(df: DataFrame) -> DataFrame:
    latest_df = get_latest_per_call(df, "stop_id", "route_id")
    return latest_df.select(
        *CALL_KEY, "route_id", "stop_id", "delay_seconds", "ingested_at"
    )
