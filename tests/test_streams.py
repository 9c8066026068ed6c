"""Tests for streaming queries across micro-batches, restarts and crashes."""

import logging
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lateline import schemas
from lateline.plans.compaction import compact_bronze
from lateline.sources import dataset
from lateline.sources.archive import SnapshotArchive
from lateline.sources.file_table import FileTable
from lateline.sources.topic import FolderTopic
from lateline.sources.versioned import VersionedTable
from lateline.sql_text import load_sql
from lateline.streaming import dedup, episodes, ingest, live_views, snapshots, summary
from tests.support.awkward import TABLES
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.faults import crash
from tests.support.rows import (
    START_TIME,
    time_at,
    bronze_row,
    make_df,
    append_file,
    message,
    record,
    make_silver_df,
    silver_row,
    write_rows,
)
from tests.support.wire import encode_feed, entity, stop_time_event, stop_update

FEED = encode_feed(
    [
        entity(
            "T1",
            "R1",
            [
                stop_update("S1", 1, stop_time_event(-5)),
                stop_update("S2", 2, stop_time_event(400)),
            ],
        )
    ]
)

# Maps each live view to its start function, input table and reference SQL query.
VIEWS = {
    live_views.HOUR_MART: (
        live_views.start_hour_mart,
        "topic_messages",
        "stream_hour_mart",
    ),
    summary.SUMMARY: (
        summary.start_summary,
        "silver_observations",
        "stream_delay_summary",
    ),
    live_views.ROUTE_WINDOWS: (
        live_views.start_route_windows,
        "silver_observations",
        "stream_route_windows",
    ),
    live_views.STOP_BOARD: (
        live_views.start_stop_board,
        "silver_observations",
        "stream_stop_board",
    ),
    episodes.EPISODES: (
        episodes.start_episodes,
        "silver_observations",
        "stream_severe_episodes",
    ),
}


def inbox_table(lake, schema):
    return FileTable(lake.path("inbox"), schema)


@pytest.mark.parametrize("view", VIEWS)
def test_live_view_matches_reference_sql_across_batches_restarts_and_crashes(
    spark, lake, awkward_dir, view
):
    start_query, table_name, sql_name = VIEWS[view]
    schema, rows = TABLES[table_name]
    source = inbox_table(lake, schema)

    def process_available_files():
        start_query(source.stream(spark, files_per_batch=1), lake).awaitTermination()

    append_file(source, rows[:40])
    process_available_files()
    append_file(source, rows[40:])
    for commit_count in (0, 1):
        with crash(VersionedTable, "commit", after_calls=commit_count):
            process_available_files()
    append_file(source, [])
    process_available_files()
    assert_matches_sql(
        lake.maintained(spark, view).read(),
        load_sql(f"streaming/{sql_name}"),
        awkward_dir,
    )


def test_deduplicates_records_across_batches_and_crash_recovery(
    spark, lake, awkward_dir
):
    schema, rows = TABLES["bronze_observations"]
    source = inbox_table(lake, schema)
    for batch in (rows[-500:], rows[:700], rows):
        append_file(source, batch)
    with crash(FileTable, "append_once", after_calls=2):
        dedup.start_unique_records(
            source.stream(spark, files_per_batch=1), lake
        ).awaitTermination()
    dedup.start_unique_records(source.stream(spark), lake).awaitTermination()
    stored_df = lake.unique_records.read(spark).drop("poll_hour")
    assert_matches_sql(stored_df, load_sql("streaming/stream_dedup"), awkward_dir)


def test_dedup_ignores_uncommitted_files_from_interrupted_write(spark, lake):
    uncommitted_dir = (
        Path(lake.unique_records.path)
        / "_temporary"
        / "0"
        / "task_0"
        / "poll_hour=2026-05-04T08"
    )
    write_rows(uncommitted_dir / "part-0.parquet", schemas.RECORD, [record()])
    source = inbox_table(lake, schemas.BRONZE_SCHEMA)
    append_file(source, [bronze_row()])
    dedup.start_unique_records(source.stream(spark), lake).awaitTermination()
    assert lake.unique_records.read(spark).count() == 1


def test_deduplicates_large_poll_backlog(spark, lake, sample_dir):
    table = lake.unique_records
    backlog_df = dataset.bronze(sample_dir).read(spark)
    for load_id in ("first", "second"):
        table.append_once(dedup.find_new_records(backlog_df, table), load_id)
    assert_matches_sql(
        table.read(spark).drop("poll_hour"),
        load_sql("streaming/stream_dedup"),
        sample_dir,
    )


def test_dedup_reads_only_hour_partitions_present_in_batch(spark, lake):
    history = [bronze_row(time=time_at(30 * step)) for step in range(20)] + [
        bronze_row(n, "junk") for n in range(20)
    ]
    table = lake.unique_records
    table.append_once(
        dedup.find_new_records(make_df(spark, schemas.BRONZE_SCHEMA, history), table),
        "history",
    )
    batch_df = make_df(
        spark,
        schemas.BRONZE_SCHEMA,
        [history[19], history[-1], bronze_row(9, time_at(575))],
    )
    new_records_df = dedup.find_new_records(batch_df, table)
    assert (
        len(table.read(spark).inputFiles()) > 20
        and len(new_records_df.inputFiles()) == 2
    )
    assert collect_tuples(new_records_df.select("delay_seconds", "poll_hour")) == [
        (9, "2026-05-04T17")
    ]


def test_stop_board_rewrites_only_affected_partitions(spark, lake):
    source = inbox_table(lake, schemas.SILVER_SCHEMA)
    files_by_run = []
    for stops in (range(100), [7]):
        append_file(source, [silver_row(stop=str(stop)) for stop in stops])
        live_views.start_stop_board(source.stream(spark), lake).awaitTermination()
        files_by_run.append(
            set(lake.maintained(spark, live_views.STOP_BOARD).read().inputFiles())
        )
    assert (
        len(files_by_run[0]) == len(files_by_run[1]) > 20
        and len(files_by_run[1] - files_by_run[0]) == 1
    )


def test_streams_process_streamed_backfilled_and_compacted_rows_exactly_once(
    spark, lake
):
    bronze = lake.bronze
    history_df = make_silver_df(spark, [silver_row(10)])
    delays = iter(range(1000, 2000))

    def append_rows(*tables):
        for table in tables:
            append_file(table, [bronze_row(next(delays)) for _ in range(5)])

    def run_streams_and_count():
        dedup_stream, alerts_stream = (
            bronze.stream(spark, lake.progress(name))
            for name in (dedup.UNIQUE_RECORDS, live_views.ALERTS)
        )
        dedup.start_unique_records(dedup_stream, lake).awaitTermination()
        live_views.start_alerts(alerts_stream, history_df, lake).awaitTermination()
        return (
            lake.unique_records.read(spark).count(),
            lake.maintained(spark, live_views.ALERTS).read().first()[2],
        )

    append_rows(bronze.streamed, bronze.backfilled)
    compact_bronze(spark, bronze)
    next(Path(bronze.streamed.path).glob("*.parquet")).unlink()
    append_rows(bronze.streamed, bronze.backfilled)
    assert run_streams_and_count() == (20, 20)
    append_rows(bronze.backfilled)
    compact_bronze(spark, bronze)
    append_rows(bronze.streamed)
    assert run_streams_and_count() == (30, 30)


def test_stream_ingests_later_backfill_without_changing_session_config(spark, lake):
    original_conf = spark.conf.getAll
    for delay, table in enumerate((lake.bronze.streamed, lake.bronze.backfilled)):
        append_file(table, [bronze_row(delay)])
        bronze_stream = lake.bronze.stream(spark, lake.progress(dedup.UNIQUE_RECORDS))
        dedup.start_unique_records(bronze_stream, lake).awaitTermination()
    assert lake.unique_records.read(spark).count() == 2
    assert spark.conf.getAll == original_conf and not any(
        "Discovery" in key for key in original_conf
    )


def test_summary_counts_distinct_ids_with_frozen_clock(spark, lake, monkeypatch):
    monkeypatch.setattr(F, "current_timestamp", lambda: F.lit(START_TIME))
    source = inbox_table(lake, schemas.SILVER_SCHEMA)
    for stop in "aab":
        append_file(source, [silver_row(stop=stop)])
    summary.start_summary(
        source.stream(spark, files_per_batch=1), lake
    ).awaitTermination()
    assert collect_tuples(lake.maintained(spark, summary.SUMMARY).read())[0][:4] == (
        3,
        1,
        1,
        2,
    )


def test_late_row_merges_two_episodes_across_midnight(spark, lake):
    source = inbox_table(lake, schemas.SILVER_SCHEMA)
    midnight = 16 * 60

    def ingest_and_read_episodes(*minutes):
        append_file(
            source, [silver_row(1000, time_at(midnight + minute)) for minute in minutes]
        )
        episodes.start_episodes(source.stream(spark), lake).awaitTermination()
        return (
            lake.maintained(spark, episodes.EPISODES)
            .read()
            .select("first_seen", "observations")
        )

    assert_same_rows(
        ingest_and_read_episodes(-15, -5, 15),
        [(time_at(midnight - 15), 2), (time_at(midnight + 15), 1)],
    )
    assert_same_rows(ingest_and_read_episodes(5), [(time_at(midnight - 15), 4)])


def test_multi_day_episode_preserves_start_time(spark, lake):
    source = inbox_table(lake, schemas.SILVER_SCHEMA)
    times = [time_at(minute) for minute in range(0, 3 * 24 * 60, 10)]
    for batch_times in (times[:-1], times[-1:]):
        append_file(source, [silver_row(1000, time) for time in batch_times])
        episodes.start_episodes(source.stream(spark), lake).awaitTermination()
    assert collect_tuples(lake.maintained(spark, episodes.EPISODES).read()) == [
        ("R1", START_TIME, times[-1], len(times), 1, 1000)
    ]


def test_very_late_row_does_not_rewrite_unrelated_episode_partitions(spark, lake):
    source = inbox_table(lake, schemas.SILVER_SCHEMA)
    table = lake.maintained(spark, episodes.EPISODES)
    overnight_episodes = [(time_at(955, day), time_at(965, day)) for day in range(9)]
    middle_day_files = []
    for times in (
        [time for bounds in overnight_episodes for time in bounds],
        [time_at(0, days=0), time_at(0, days=9)],
    ):
        append_file(source, [silver_row(1000, time) for time in times])
        episodes.start_episodes(source.stream(spark), lake).awaitTermination()
        middle_day_files += table.read([str(time_at(days=4).date())]).inputFiles()
    new_episodes = [(time, time) for time in times]
    assert_same_rows(
        table.read().select("first_seen", "last_seen"),
        overnight_episodes + new_episodes,
    )
    assert middle_day_files[0] == middle_day_files[1]


def test_summary_does_not_double_count_ids_after_checkpoint_loss(spark, lake):
    source = inbox_table(lake, schemas.SILVER_SCHEMA)
    append_file(source, [silver_row(stop="a"), silver_row(stop="b")])
    for _ in range(2):
        summary.start_summary(source.stream(spark), lake).awaitTermination()
        shutil.rmtree(lake.progress(summary.SUMMARY))
    assert collect_tuples(lake.maintained(spark, summary.SUMMARY).read())[0][:4] == (
        2,
        1,
        1,
        2,
    )


def test_alert_is_retracted_when_later_rows_lower_mean_delay(spark, lake):
    source = inbox_table(lake, schemas.BRONZE_SCHEMA)
    history_df = make_silver_df(spark, [silver_row(100)])

    def ingest_and_read_alerts(rows):
        append_file(source, rows)
        live_views.start_alerts(
            source.stream(spark), history_df, lake
        ).awaitTermination()
        return collect_tuples(lake.maintained(spark, live_views.ALERTS).read())

    assert (
        ingest_and_read_alerts(
            [bronze_row(410)] * 9 + [bronze_row(5000, route="unknown")] * 10
        )
        == []
    )
    assert ingest_and_read_alerts([bronze_row(410, route=" r1")]) == [
        ("R1", START_TIME, 10, 410.0, 100.0)
    ]
    assert ingest_and_read_alerts([bronze_row(300)]) == []


def test_alert_stream_with_empty_history_keeps_state_and_emits_no_alerts(spark, lake):
    source = inbox_table(lake, schemas.BRONZE_SCHEMA)
    for _ in range(2):
        append_file(source, [bronze_row(5000)] * 10)
        live_views.start_alerts(
            source.stream(spark), make_silver_df(spark, []), lake
        ).awaitTermination()
    assert lake.maintained(spark, live_views.ALERTS).read().isEmpty()


def test_live_view_writes_small_date_partition_as_single_file(spark, lake):
    source = inbox_table(lake, schemas.SILVER_SCHEMA)
    append_file(source, [silver_row(route=str(route)) for route in range(20)])
    live_views.start_route_windows(source.stream(spark), lake).awaitTermination()
    assert (
        len(lake.maintained(spark, live_views.ROUTE_WINDOWS).read().inputFiles()) == 1
    )


def test_bronze_ingests_messages_exactly_once_across_restarts_compaction_and_expiry(
    spark, lake
):
    source = inbox_table(lake, schemas.MESSAGE_SCHEMA)
    row_counts = []
    for payloads in ([record(5), b"oops"], [record(5), None], []):
        if payloads:
            append_file(source, [message(value) for value in payloads])
        ingest.start_bronze_ingest(source.stream(spark), lake).awaitTermination()
        row_counts.append(lake.bronze.read(spark).count())
        if len(row_counts) == 1:
            compact_bronze(spark, lake.bronze)
            for expired_file in Path(lake.bronze.streamed.path).glob("*.parquet"):
                expired_file.unlink()
    assert row_counts == [2, 4, 4]
    dedup.start_unique_records(
        lake.bronze.stream(spark, lake.progress(dedup.UNIQUE_RECORDS)), lake
    ).awaitTermination()
    assert lake.unique_records.read(spark).count() == 2


def test_running_view_consumes_silver_stream_started_later(spark, lake):
    source = inbox_table(lake, schemas.MESSAGE_SCHEMA)
    lake.live_silver.create(spark)
    board_query = live_views.start_stop_board(
        lake.live_silver.stream(spark), lake, every="100 milliseconds"
    )
    append_file(source, [message(record(90, time_at(1))), message(record(0))])
    ingest.start_silver(source.stream(spark), lake).awaitTermination()
    board_query.processAllAvailable()
    assert board_query.isActive
    assert collect_tuples(lake.maintained(spark, live_views.STOP_BOARD).read()) == [
        ("S1", "R1", "T1", 90, time_at(1), 2)
    ]


def test_producer_reports_failed_snapshots_and_publishes_valid_records_once(
    spark, lake, caplog
):
    caplog.set_level(logging.INFO, "lateline")
    source = inbox_table(lake, schemas.SNAPSHOT)
    append_file(
        source,
        [
            (snapshot_id, content, START_TIME)
            for snapshot_id, content in enumerate((FEED[:-1], FEED, None, FEED))
        ],
    )
    with crash(FolderTopic, "publish", after_calls=1):
        snapshots.start_producer(
            source.stream(spark), lake.topic, lake
        ).awaitTermination()
    snapshots.start_producer(source.stream(spark), lake.topic, lake).awaitTermination()
    assert (
        lake.topic.read(spark).select("message_id").distinct().count()
        == lake.topic.read(spark).count()
        == 4
    )
    assert "delivered 4 records" in caplog.text
    failed_df = lake.failed_snapshots.read(spark).select("snapshot_id", "status")
    assert_same_rows(failed_df, [(0, "corrupt"), (2, "missing")])


def test_backfill_loads_each_file_once_and_reports_undecodable_files(
    spark, lake, tmp_path
):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    for name, content in (
        ("1_20260504T080000.pb", FEED),
        ("2_20260504T080100.pb", FEED[:-1]),
    ):
        (archive_dir / name).write_bytes(content)
        snapshots.start_backfill(
            SnapshotArchive(str(archive_dir)).stream(spark), lake
        ).awaitTermination()
    loaded_df = lake.bronze.read(spark).select(
        "delay_seconds", "kafka_timestamp", "delay_category"
    )
    assert_same_rows(
        loaded_df, [(-5, START_TIME, "on_time"), (400, START_TIME, "moderate")]
    )
    [(path,)] = collect_tuples(lake.failed_snapshots.read(spark).select("path"))
    assert Path(path).name == "2_20260504T080100.pb"
    assert not any("Discovery" in key for key in spark.conf.getAll)
