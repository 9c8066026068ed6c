"""Tests for batch job output, reporting, idempotency and failure recovery."""

import os
import shutil
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lateline import schemas
from lateline.named_queries import named_queries
from lateline.operators import marts, sketches
from lateline.operators.staging import stage_silver, to_export
from lateline.plans import compaction, flows, gold, increments, loads, migration
from lateline.plans.lake import Lake
from lateline.session import with_settings
from lateline.sources import dataset
from lateline.sources.catalog import WarehouseTable
from lateline.sources.silver import SilverTable
from lateline.sources.versioned import VersionedTable
from lateline.sql_text import get_query_sql
from tests.support.awkward import SILVER_ROWS
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.faults import (
    INJECTED_ERROR_MESSAGE,
    crash,
    with_task_failure,
    with_transient_task_failures,
)
from tests.support.rows import (
    time_at,
    bronze_row,
    make_df,
    append_file,
    make_silver_df,
    silver_row,
)

BRONZE_ROWS = [bronze_row(delay) for delay in (-30, 30, 90, 600, 9000, None)]


@pytest.fixture
def bronze(spark):
    return make_df(spark, schemas.BRONZE_SCHEMA, BRONZE_ROWS)


def inject_row_loss(monkeypatch, owner, method):
    original_write = getattr(owner, method)
    predicate = "NOT delay_seconds <=> 30"
    monkeypatch.setattr(
        owner,
        method,
        lambda table, df, *args: original_write(table, df.filter(predicate), *args),
    )


def test_rebuild_partitions_silver_and_reports_bronze_and_silver_metrics(spark, lake):
    rows = [*BRONZE_ROWS, bronze_row(0) | {"delay_category": "unknown"}]
    assert loads.rebuild_silver(
        make_df(spark, schemas.BRONZE_SCHEMA, rows), lake.silver
    ) == loads.SilverReport(
        bronze_rows=7,
        bronze_by_category={
            "on_time": 1,
            "minor": 2,
            "moderate": 1,
            "severe": 2,
            "other": 1,
        },
        silver_rows=5,
        silver_by_category={
            "on_time": 1,
            "minor": 2,
            "moderate": 1,
            "severe": 0,
            "other": 1,
        },
        silver_by_delayed={True: 2, False: 3},
        minute_quartiles=dict(
            min_minutes=-0.5,
            p25_minutes=0.0,
            p50_minutes=0.5,
            p75_minutes=1.5,
            max_minutes=10.0,
        ),
    )
    assert len(list(Path(lake.silver.path).rglob("delay_category=*"))) == 4


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, lake, bronze):
    report = loads.rebuild_silver(with_transient_task_failures(bronze), lake.silver)
    assert (report.bronze_rows, report.silver_rows) == (6, 4)
    increments.append_to_silver(with_transient_task_failures(bronze), "again", lake)
    assert lake.silver.read(spark).count() == 8


@pytest.mark.parametrize(
    "writer", [(SilverTable, "overwrite"), (WarehouseTable, "replace_rows")]
)
def test_row_loss_during_load_aborts_refresh(spark, lake, bronze, monkeypatch, writer):
    inject_row_loss(monkeypatch, *writer)
    with pytest.raises(loads.LoadMismatch, match="minor"):
        flows.refresh_gold(bronze, lake)
    assert not spark.catalog.databaseExists(lake.gold.name)


def test_reload_creates_then_overwrites_warehouse_table(spark, lake):
    assert (
        loads.reload_warehouse(
            make_silver_df(spark, [silver_row(5)] * 3), lake.warehouse
        )
        == 3
    )
    assert (
        loads.reload_warehouse(
            make_silver_df(spark, [silver_row(90, time=None)]), lake.warehouse
        )
        == 1
    )
    warehouse_df = spark.table(lake.warehouse.qualified_name)
    assert warehouse_df.columns == [
        name.upper() for name in schemas.WAREHOUSE_SCHEMA.names
    ]
    assert collect_tuples(warehouse_df) == [
        (
            "T1",
            "R1",
            "S1",
            1,
            90,
            1.5,
            "minor",
            "True",
            None,
            "2027-05-04 08:00:00.000000",
        )
    ]


def test_reload_scans_silver_once_and_does_not_double_count_retries(spark, lake):
    silver_df = make_silver_df(spark, [silver_row(5)] * 3)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        loads.reload_warehouse(
            silver_df.mapInArrow(count_rows, silver_df.schema), lake.warehouse
        )
        == rows_read.value
        == 3
    )
    assert (
        loads.reload_warehouse(with_transient_task_failures(silver_df), lake.warehouse)
        == 3
    )


def test_warehouse_supports_jdbc_catalog(spark, lake, bronze):
    # Derby runs in memory inside the Spark process. It cannot compare long text columns, so pushdown is disabled.
    catalog_conf = {
        "spark.sql.catalog.dwh": "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
        "spark.sql.catalog.dwh.url": "jdbc:derby:memory:dwh;create=true",
        "spark.sql.catalog.dwh.pushDownPredicate": "false",
        "spark.sql.catalog.dwh.pushDownAggregate": "false",
    }
    lake = replace(lake, warehouse_schema="dwh.transit")
    with with_settings(spark, catalog_conf):
        loads.reload_warehouse(
            make_silver_df(spark, [silver_row(5, route="OLD")]), lake.warehouse
        )
        assert flows.refresh_gold(bronze, lake)
        assert_same_rows(lake.warehouse.read(spark), to_export(lake.silver.read(spark)))
    assert collect_tuples(
        lake.gold.read(spark, gold.BY_ROUTE).select("route_id", "total_stops")
    ) == [("R1", 4)]


def test_failed_refresh_recovers_on_rerun(spark, lake, bronze):
    assert not flows.refresh_gold(
        make_df(spark, schemas.BRONZE_SCHEMA, [bronze_row(5, "junk", route="old")]),
        lake,
    )
    with crash(WarehouseTable, "replace_rows", after_calls=1):
        flows.refresh_gold(bronze, lake)
    assert collect_tuples(lake.gold.read(spark, gold.BY_ROUTE).select("route_id")) == [
        ("OLD",)
    ]
    assert (
        lake.gold.read(spark, gold.STAGING_VIEW).count() == 4
    ), "the view stores no rows of its own"

    assert flows.refresh_gold(bronze, lake)
    assert collect_tuples(lake.gold.read(spark, gold.BY_ROUTE)) == [
        ("R1", 4, 2, 2.88, 10.0, 50.0, 0, 1, 2)
    ]
    assert (
        collect_tuples(lake.gold.read(spark, gold.CHECK_REPORT).select("status"))
        == [("pass",)] * 10
    )


def test_append_to_silver_is_idempotent(spark, lake, bronze):
    lake.silver.overwrite(make_silver_df(spark, [silver_row(30)]))
    assert [increments.append_to_silver(bronze, "monday", lake) for _ in range(2)] == [
        True,
        False,
    ]
    assert_same_rows(
        lake.silver.read(spark).select("delay_seconds"), zip([-30, 30, 30, 90, 600])
    )


@pytest.mark.parametrize("rebuilt_from", [0, 2, 12])
def test_increment_replay_after_rebuild_does_not_lose_or_duplicate_rows(
    spark, lake, rebuilt_from
):
    rows = BRONZE_ROWS * 2
    increment_df = make_df(spark, schemas.BRONZE_SCHEMA, rows)
    increments.append_to_silver(increment_df, "monday", lake)
    loads.rebuild_silver(
        make_df(spark, schemas.BRONZE_SCHEMA, [bronze_row(7), *rows[:rebuilt_from]]),
        lake.silver,
    )
    assert [
        increments.append_to_silver(increment_df, "monday", lake) for _ in range(2)
    ] == [rebuilt_from < 12, False]
    assert_same_rows(
        lake.silver.read(spark).select("delay_seconds"),
        zip([7, *[-30, 30, 90, 600] * 2]),
    )


def test_incomplete_or_invalid_rebuild_is_not_visible_to_queries(
    spark, lake, bronze, monkeypatch
):
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        lake.silver.overwrite(with_task_failure(make_silver_df(spark, [silver_row()])))
    with pytest.raises(FileNotFoundError, match="has not finished"):
        dataset.silver(lake.root).read(spark)

    lake.silver.overwrite(make_silver_df(spark, [silver_row(7)]))
    with crash(VersionedTable, "commit", after_calls=0):
        loads.rebuild_silver(bronze, lake.silver)
    inject_row_loss(monkeypatch, SilverTable, "overwrite")
    with pytest.raises(loads.LoadMismatch):
        loads.rebuild_silver(bronze, lake.silver)
    assert collect_tuples(
        dataset.silver(lake.root).read(spark).select("delay_seconds")
    ) == [(7,)]


def test_migrated_lake_preserves_rows_and_supports_queries_streams_and_compaction(
    spark, lake, awkward_dir
):
    source_lake = Lake(awkward_dir)
    for _ in range(2):
        migration.migrate_lake(spark, source_lake, replace(lake, table_format="orc"))
    assert not list(Path(lake.root).rglob("*.parquet"))
    assert_same_rows(lake.silver.read(spark), source_lake.silver.read(spark))
    for name in ("delayed_breakdown", "stream_baseline_alerts", "stream_stop_board"):
        query = named_queries()[name]
        assert_matches_sql(query(spark, lake.root), get_query_sql(query), awkward_dir)
    compaction.compact_bronze(spark, lake.bronze)
    assert_same_rows(lake.bronze.read(spark), source_lake.bronze.read(spark))


def test_upsert_does_not_overwrite_newer_records(spark, lake):
    first_batch = [silver_row(10, time_at(5)), silver_row(10, time_at(5), sequence=2)]
    second_batch = [
        silver_row(99, time_at(4)),
        silver_row(20, time_at(5), sequence=2),
        silver_row(30, time_at(days=1)),
    ]
    for rows in (first_batch, second_batch, first_batch):
        increments.merge_latest_delays(make_silver_df(spark, rows), lake)
    latest_df = lake.maintained(spark, increments.LATEST_DELAYS).read()
    expected = [(1, 10, time_at(5)), (2, 20, time_at(5)), (1, 30, time_at(days=1))]
    assert_same_rows(
        latest_df.select("stop_sequence", "delay_seconds", "ingested_at"), expected
    )


def test_incremental_merge_matches_full_rebuild(spark, lake):
    batches = {
        "first": make_silver_df(spark, SILVER_ROWS[:9]),
        "second": make_silver_df(spark, SILVER_ROWS[9:]),
    }
    for name, is_new in (("first", True), ("second", True), ("first", False)):
        assert (
            increments.merge_route_mart(stage_silver(batches[name]), name, lake)
            == is_new
        )
        assert increments.merge_daily_sketches(batches[name], name, lake) == is_new
    full_df = make_silver_df(spark, SILVER_ROWS)
    rebuilt_df = marts.delay_by_route(marts.to_delay_totals(stage_silver(full_df)))
    assert collect_tuples(increments.read_route_mart(spark, lake)) == collect_tuples(
        rebuilt_df
    )
    daily_sketches = (
        lake.maintained(spark, increments.DAILY_SKETCHES).read(),
        sketches.build_daily_id_sketches(full_df),
    )
    assert_same_rows(*map(sketches.distinct_ids_by_period, daily_sketches))


def files_per_date(spark, lake):
    stats_df = compaction.describe_compacted(lake.bronze.compacted(spark).read())
    return [
        count
        for (count,) in collect_tuples(
            stats_df.orderBy("arrival_date").select("file_count")
        )
    ]


def test_compaction_does_not_lose_or_duplicate_rows_as_files_arrive(spark, lake):
    batches = [
        [bronze_row(None, None, time_at(days=day), trip=None), bronze_row(day)]
        for day in (0, 1, 1, 2)
    ]
    expected_df = make_df(
        spark, schemas.BRONZE_SCHEMA, [row for rows in batches for row in rows]
    )
    for rows in batches[:3]:
        append_file(lake.bronze.streamed, rows)
    assert compaction.compact_bronze(spark, lake.bronze) == 6
    append_file(lake.bronze.backfilled, batches[3][:1])
    append_file(lake.bronze.streamed, batches[3][1:])
    assert_same_rows(lake.bronze.read(spark), expected_df)

    assert [compaction.compact_bronze(spark, lake.bronze) for _ in range(2)] == [2, 0]
    assert_same_rows(lake.bronze.read(spark), expected_df)
    assert files_per_date(spark, lake) == [1, 1, 1]


def test_compaction_splits_large_partition_into_files_near_target_size(
    spark, lake, sample_dir
):
    fixed_timestamp = F.expr("TIMESTAMP_NTZ '2026-05-04 08:00:00'")
    lake.bronze.streamed.overwrite(
        dataset.bronze(sample_dir)
        .read(spark)
        .withColumn("kafka_timestamp", fixed_timestamp)
    )
    append_file(lake.bronze.streamed, [bronze_row(arrived=time_at(days=1))])
    compaction.compact_bronze(spark, lake.bronze, target_bytes=60_000)
    large_partition_files, small_partition_files = files_per_date(spark, lake)
    assert large_partition_files > 2 and small_partition_files == 1
    assert (
        max(
            file.stat().st_size
            for file in Path(lake.bronze.compacted_path).rglob("*.parquet")
        )
        < 120_000
    )


def test_compaction_tracks_processed_files_regardless_of_modification_time(
    spark, lake, tmp_path
):
    for _ in range(3):
        append_file(lake.bronze.streamed, BRONZE_ROWS)
    compaction.compact_bronze(spark, lake.bronze)
    copied_lake = Lake(
        str(shutil.copytree(lake.root, tmp_path / "a copy", copy_function=shutil.copy))
    )
    assert copied_lake.bronze.read(spark).count() == 18

    append_file(copied_lake.bronze.streamed, BRONZE_ROWS[:5])
    for file in Path(copied_lake.bronze.streamed.path).iterdir():
        os.utime(file, (0, 0))
    assert copied_lake.bronze.read(spark).count() == 23
    assert compaction.compact_bronze(spark, copied_lake.bronze) == 5
    assert copied_lake.bronze.read(spark).count() == 23


def test_compaction_sizes_files_per_partition_and_does_not_rewrite_full_files(
    spark, lake
):
    wide_rows = [
        bronze_row(trip="".join(uuid.uuid4().hex for _ in range(30)))
        for _ in range(1000)
    ]
    append_file(
        lake.bronze.streamed,
        wide_rows
        + [bronze_row(n % 50, arrived=time_at(days=1)) for n in range(20_000)],
    )
    compaction.compact_bronze(spark, lake.bronze, target_bytes=200_000)
    wide_files, narrow_files = files_per_date(spark, lake)
    assert 4 <= wide_files <= 7 and narrow_files == 1

    files_before = set(lake.bronze.compacted(spark).read().inputFiles())
    append_file(
        lake.bronze.streamed, [bronze_row(), bronze_row(arrived=time_at(days=1))]
    )
    compaction.compact_bronze(spark, lake.bronze, target_bytes=200_000)
    assert (
        len(files_before - set(lake.bronze.compacted(spark).read().inputFiles())) == 1
    )
    assert (
        files_per_date(spark, lake) == [wide_files + 1, 1]
        and lake.bronze.read(spark).count() == 21_002
    )


def test_row_loss_during_compaction_leaves_bronze_unchanged(
    spark, lake, bronze, monkeypatch
):
    append_file(lake.bronze.streamed, BRONZE_ROWS)
    inject_row_loss(monkeypatch, VersionedTable, "draft")
    with pytest.raises(loads.LoadMismatch):
        compaction.compact_bronze(spark, lake.bronze)
    assert_same_rows(lake.bronze.read(spark), bronze)
