"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lateline import schemas
from lateline.cli import build_parser, main
from lateline.plans import gold
from lateline.sources.file_table import FileTable
from lateline.sql_text import load_sql
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    run_sql,
)
from tests.support.faults import INJECTED_ERROR_MESSAGE, crash, with_task_failure
from tests.support.rows import (
    bronze_row,
    make_df,
    make_silver_df,
    silver_row,
    warehouse_row,
    write_rows,
)
from tests.support.wire import encode_feed, entity, stop_update


@pytest.fixture
def run(spark, lake):
    """Return a CLI runner for the lake that drops catalog entries before each command to simulate a new process."""

    def run_command(*args):
        for schema in (lake.gold_schema, lake.warehouse_schema):
            for table in (
                spark.catalog.listTables(schema)
                if spark.catalog.databaseExists(schema)
                else []
            ):
                spark.sql(
                    f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {schema}.{table.name}"
                )
        schema_args = [
            "--warehouse-schema",
            lake.warehouse_schema,
            "--gold-schema",
            lake.gold_schema,
        ]
        return main([*map(str, args), "--lake", lake.root, *schema_args])

    return run_command


def test_individual_stages_and_full_rerun_produce_same_summary(
    spark, lake, run, awkward_dir
):
    assert run("produce", "--source", awkward_dir, "--drain") == 0
    assert run("ingest", "--drain") == 0
    assert [run(stage) for stage in ("clean", "export", "build", "check")] == [
        0,
        0,
        0,
        0,
    ]
    assert_matches_sql(
        lake.gold.read(spark, gold.SUMMARY),
        load_sql("plans/summary_of_feeds"),
        awkward_dir,
    )

    assert run("run-all", "--source", awkward_dir) == 0
    assert_matches_sql(
        lake.gold.read(spark, gold.SUMMARY),
        load_sql("plans/summary_of_feeds"),
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("fault", "status"),
    [({"delay_category": "unknown"}, 0), ({"ingested_at": "NaT"}, 1)],
)
def test_check_exits_nonzero_on_errors_but_not_warnings(
    spark, lake, run, fault, status
):
    lake.warehouse.replace_rows(
        make_df(spark, schemas.WAREHOUSE_SCHEMA, [warehouse_row() | fault])
    )
    assert (run("build"), run("check")) == (0, status)
    assert (
        lake.gold.read(spark, gold.CHECK_REPORT).filter("status <> 'pass'").count() == 1
    )


@pytest.mark.parametrize("stage", ["clean", "build", "check", "compact"])
def test_stage_with_missing_input_fails_without_publishing(spark, lake, run, stage):
    with pytest.raises(FileNotFoundError):
        run(stage)
    assert not spark.catalog.databaseExists(lake.gold_schema)


def test_export_ignores_partial_output_of_failed_rebuild(spark, lake, run):
    silver_df = make_silver_df(spark, [silver_row()])
    lake.silver.overwrite(silver_df)
    assert run("export") == 0
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        lake.silver.overwrite(with_task_failure(silver_df))
    assert run("export") == 0
    assert spark.read.parquet(lake.warehouse.location).count() == 1


def test_migrated_lake_preserves_format_without_format_flag(
    spark, lake, run, awkward_dir
):
    assert (run("migrate", awkward_dir, "--format", "orc"), run("clean")) == (0, 0)
    assert all(file.endswith(".orc") for file in lake.silver.read(spark).inputFiles())
    assert_matches_sql(
        lake.silver.read(spark).drop("processed_at"),
        load_sql("operators/cleaned_bronze"),
        awkward_dir,
    )


def test_show_exports_published_mart_as_csv(run, awkward_dir, tmp_path):
    assert (
        run("refresh", "--source", awkward_dir) == 1
    ), "unreadable poll times fail a check"
    assert (
        run(
            "show",
            gold.BY_HOUR,
            "--output",
            tmp_path / "hours",
            "--output-format",
            "csv",
        )
        == 0
    )
    [file] = (tmp_path / "hours").glob("*.csv")
    assert file.read_text().startswith("hour_of_day,total_stops,")


@pytest.mark.parametrize(
    "arguments",
    ["", "clean", "query no_such_query data", "clean --lake here --conf oops"],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())


def test_trigger_interval_defaults_to_thirty_seconds():
    options = build_parser().parse_args(["ingest", "--lake", "here"])
    assert (options.every, options.drain) == ("30 seconds", False)


def test_backfill_retry_and_compaction_do_not_duplicate_rows(
    spark, lake, run, tmp_path, caplog
):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    (archive_dir / "1_20260504T080000.pb").write_bytes(
        encode_feed([entity("T1", "R1", [stop_update()] * 3)])
    )
    with crash(FileTable, "append_once", after_calls=1):
        run("backfill", archive_dir)
    assert (run("backfill", archive_dir), run("compact")) == (0, 0)
    assert caplog.text.count("batch 0 read 1 rows") == 1
    assert (
        lake.bronze.compacted(spark).read().count()
        == lake.bronze.read(spark).count()
        == 3
    )


def test_increments_are_appended_merged_and_shown(lake, run, tmp_path, capsys):
    write_rows(
        tmp_path / "new.parquet",
        schemas.BRONZE_SCHEMA,
        [bronze_row(90, route="night  bus")],
    )
    assert run("append-silver", tmp_path / "new.parquet", "--name", "monday") == 0
    assert run("merge", lake.silver.path, "--name", "monday") == 0
    assert run("show", "route_mart") == 0
    assert "NIGHT BUS" in capsys.readouterr().out


def test_live_summary_reads_from_live_silver(run, awkward_dir, tmp_path):
    assert run("live", "silver", "--source", awkward_dir, "--drain") == 0
    assert run("live", "summary", "--drain") == 0
    assert run("show", "summary", "--output", tmp_path / "summary") == 0
    staged_sql = f"FROM ({load_sql('streaming/cleaned_messages')}) WHERE trip_id <> ''"
    expected = run_sql(
        f"WITH staged AS ({staged_sql}) {load_sql('operators/summary_of_staged')}",
        awkward_dir,
    )
    assert_same_rows(
        collect_tuples(pq.read_table(tmp_path / "summary")), collect_tuples(expected)
    )


def test_quarantine_overwrites_previous_run(spark, lake, run, awkward_dir, empty_dir):
    for source, is_empty in ((awkward_dir, False), (empty_dir, True)):
        assert (
            run("quarantine-messages", "--source", source),
            run("quarantine-rejects", "--source", source),
        ) == (0, 0)
        assert (
            lake.faulty_messages.read(spark).isEmpty()
            == lake.rejected_rows.read(spark).isEmpty()
            == is_empty
        )


def test_forecast_uses_saved_model(run, awkward_dir, tmp_path):
    assert run("train", "route_forecast", "--source", awkward_dir) == 0
    assert (
        run("forecast", "2027-01-01", "--days", 3, "--output", tmp_path / "forecast")
        == 0
    )
    assert pq.read_table(tmp_path / "forecast").num_rows == 3 * 4


def test_trained_models_score_trips_and_planned_journeys(
    run, awkward_dir, tmp_path, capsys
):
    journeys_path = tmp_path / "journeys.parquet"
    pq.write_table(
        pa.table({"route_id": ["TRUNK"], "stop_id": ["HUB"], "hour_of_day": [23]}),
        journeys_path,
    )
    assert [
        run("train", model, "--source", awkward_dir)
        for model in ("trip_end", "delay_risk")
    ] == [0, 0]
    assert run("predict-trip-ends", "--source", awkward_dir) == 0
    assert "predicted_seconds" in capsys.readouterr().out
    assert run("predict-risk", journeys_path, "--output", tmp_path / "risks") == 0
    [prediction] = pq.read_table(tmp_path / "risks").to_pylist()
    assert 0.5 < prediction["risk"] <= 1


def test_query_does_not_overwrite_existing_output(spark, awkward_dir, tmp_path):
    args = [
        "query",
        "delayed_breakdown",
        awkward_dir,
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(args) == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)
    assert pq.read_table(tmp_path / "result").num_rows == 2
