"""Tests for tables, topics, archives and scratch storage, focusing on retried and interrupted writes."""

import os
from datetime import UTC, date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from lateline import schemas
from lateline.session import run_concurrently, with_settings
from lateline.sources import scratch
from lateline.sources.archive import SnapshotArchive
from lateline.sources.file_table import FileTable
from lateline.sources.files import StoragePath
from lateline.sources.silver import SilverTable
from lateline.sources.topic import KafkaTopic, kafka_records_to_messages
from lateline.sources.versioned import VersionedTable
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.faults import INJECTED_ERROR_MESSAGE, crash, with_task_failure
from tests.support.rows import (
    START_TIME,
    make_df,
    make_silver_df,
    silver_row,
    write_rows,
)

MONDAY = date(2026, 5, 4)
TUESDAY = date(2026, 5, 5)


def make_delays_df(spark, *delays):
    return make_silver_df(spark, [silver_row(delay) for delay in delays])


def read_delays(spark, table):
    return sorted(
        delay for (delay,) in collect_tuples(table.read(spark).select("delay_seconds"))
    )


def make_entries_df(spark, *rows):
    return make_df(spark, "date date, key string, value int", list(rows))


def get_input_files(df):
    return set(df.inputFiles())


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(spark, lake):
    with with_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for delays in ([0, 100, 1000], [100], []):
            lake.silver.overwrite(make_delays_df(spark, *delays))
            assert read_delays(spark, lake.silver) == delays
    assert lake.silver.read(spark).schema == schemas.SILVER_SCHEMA


@pytest.mark.parametrize(
    ("kind", "moves"), [(FileTable, 1), (FileTable, 3), (SilverTable, 0)]
)
def test_interrupted_append_completes_on_retry_without_duplicates(
    spark, lake, kind, moves
):
    table = kind(lake.path("table"), schemas.SILVER_SCHEMA, ("delay_category",))
    batch_df = make_delays_df(spark, 0, 100, 1000)
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        table.append_once(with_task_failure(batch_df), "day/1")
    with crash(StoragePath, "move_to", after_calls=moves):
        table.append_once(batch_df, "day/1")
    assert table.loads(spark) == []
    assert table.append_once(batch_df, "day/1")
    assert not table.append_once(batch_df, "day/1")
    assert read_delays(spark, table) == [0, 100, 1000]
    assert table.loads(spark) == ["day/1"]


def test_file_table_read_raises_after_interrupted_overwrite(spark, lake):
    table = FileTable(lake.path("table"), schemas.SILVER_SCHEMA)
    table.overwrite(make_delays_df(spark, 5))
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        table.overwrite(with_task_failure(make_delays_df(spark, 7)))
    with pytest.raises(RuntimeError, match="has not finished"):
        table.read(spark)


def test_silver_round_trips_empty_delay_category(spark, lake):
    lake.silver.overwrite(
        make_silver_df(spark, [silver_row() | {"delay_category": ""}])
    )
    assert collect_tuples(lake.silver.read(spark).select("delay_category")) == [("",)]


def test_new_and_existing_readers_see_latest_version_after_pruning(spark, tmp_path):
    writer = VersionedTable(spark, str(tmp_path))
    existing_reader = VersionedTable(spark, str(tmp_path))
    writer.replace(make_entries_df(spark, (MONDAY, "a", 1)))
    assert existing_reader.exists()
    for value in (2, 3):
        writer.replace(make_entries_df(spark, (MONDAY, "a", value)))
    for version_file in sorted((tmp_path / "_versions").glob("*.json"))[:2]:
        version_file.unlink()
    assert (
        collect_tuples(VersionedTable(spark, str(tmp_path)).read())
        == collect_tuples(existing_reader.read())
        == [(MONDAY, "a", 3)]
    )


def test_upsert_rewrites_only_affected_date_partitions(spark, lake):
    table = lake.maintained(spark, "table", day_of="date")
    table.upsert(
        make_entries_df(spark, (MONDAY, "a", 1), (TUESDAY, "a", 1), (TUESDAY, "b", 1)),
        ["date", "key"],
    )
    previous_df = table.read()
    monday_files = get_input_files(table.read([str(MONDAY)]))

    updates_df = make_entries_df(
        spark,
        (TUESDAY, "a", 2),
        (TUESDAY, "b", 0),
        (TUESDAY, "c", 3),
        (date(2027, 1, 1), "d", 0),
    )
    assert table.upsert(updates_df, ["date", "key"], keep=F.col("value") > 0) == [
        str(TUESDAY)
    ]
    assert_same_rows(
        lake.maintained(spark, "table").read(),
        [(MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, "c", 3)],
    )
    assert monday_files < get_input_files(table.read())
    assert_same_rows(previous_df.select("value"), [(1,)] * 3)


def test_failed_merge_preserves_last_committed_version(spark, lake):
    table = lake.maintained(spark, "table", day_of="date")
    table.replace(make_entries_df(spark, (MONDAY, "a", 1)), notes={"step": 1})
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        table.merge(
            make_entries_df(spark, (MONDAY, "a", 2), (TUESDAY, "a", 2)),
            lambda _, updates_df: with_task_failure(updates_df),
            {"step": 2},
        )
    reopened = lake.maintained(spark, "table")
    assert (collect_tuples(reopened.read()), reopened.notes()) == (
        [(MONDAY, "a", 1)],
        {"step": 1},
    )


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(
        make_entries_df(spark, (MONDAY, "earlier run", 0))
    )
    existing_dirs = set(tmp_path.glob("rows-*"))
    table = VersionedTable(spark, str(tmp_path), versions_kept=2)
    for value in range(4):
        table.replace(make_entries_df(spark, (MONDAY, "a", value)))
    assert existing_dirs < set(tmp_path.glob("rows-*"))
    assert len(list(tmp_path.glob("rows-*"))) == 3
    assert collect_tuples(table.read()) == [(MONDAY, "a", 3)]


def test_archive_parses_timestamp_from_filename_with_mtime_fallback(spark, tmp_path):
    (tmp_path / "may").mkdir()
    (tmp_path / "may" / "12_20260504T080000.000250.pb").write_bytes(b"named")
    (tmp_path / "latest.bin").write_bytes(b"unnamed")
    os.utime(tmp_path / "latest.bin", (0, START_TIME.replace(tzinfo=UTC).timestamp()))
    parsed_row, fallback_row = collect_tuples(
        SnapshotArchive(str(tmp_path)).read(spark).orderBy("content").drop("path")
    )
    assert parsed_row == (12, b"named", datetime(2026, 5, 4, 8, 0, 0, 250))
    assert fallback_row[1:] == (b"unnamed", START_TIME)


def test_kafka_records_convert_to_messages_with_unique_ids_and_utc_timestamps(spark):
    records = [
        (b"{}", partition, offset, START_TIME.replace(tzinfo=UTC))
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    messages_df = kafka_records_to_messages(
        make_df(
            spark,
            "value binary, partition int, offset bigint, timestamp timestamp",
            records,
        )
    )
    assert messages_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.MESSAGE_SCHEMA
    ]
    assert len(set(collect_tuples(messages_df))) == 4
    assert set(collect_tuples(messages_df.drop("message_id"))) == {(b"{}", START_TIME)}


def test_kafka_subscription_uses_earliest_offsets_unless_overridden():
    expected = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "stops",
        "startingOffsets": "earliest",
    }
    assert KafkaTopic("broker:9092", "stops").subscription() == expected
    overrides = {"startingOffsets": "latest"}
    assert (
        KafkaTopic("broker:9092", "stops", overrides).subscription()
        == expected | overrides
    )


@pytest.mark.parametrize("save", [scratch.materialize, scratch.as_scratch_table])
def test_materialized_result_survives_input_deletion_and_cache_eviction(
    spark, tmp_path, save
):
    write_rows(tmp_path / "input.parquet", schemas.SILVER_SCHEMA, [silver_row(7)])
    materialized_df = save(
        spark.read.parquet(str(tmp_path / "input.parquet")).select("delay_seconds")
    )
    (tmp_path / "input.parquet").unlink()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_tuples(materialized_df) == [(7,)]


def test_cluster_requires_configured_checkpoint_dir():
    session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"


def test_all_concurrent_actions_run_even_if_one_fails(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    last_action = Mock()
    with pytest.raises(OSError, match=INJECTED_ERROR_MESSAGE):
        run_concurrently(
            spark, Mock(side_effect=OSError(INJECTED_ERROR_MESSAGE)), last_action
        )
    last_action.assert_called_once()
