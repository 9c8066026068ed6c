"""Tests for physical plan properties that query results on small tables cannot reveal."""

import re

import pytest

from lateline.named_queries import named_queries
from lateline.network import calls, service
from lateline.operators import cleaning, feed, messages, staging
from lateline.session import with_settings
from lateline.sources import dataset

QUERIES = named_queries()
PYTHON_OPERATORS = re.compile(r"EvalPython|InPandas|InArrow")


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with with_settings(spark, settings):
        yield explain


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_no_shuffle_between_topic_and_staging(spark, awkward_dir, plan_of):
    silver_df = cleaning.to_silver(
        messages.to_bronze(dataset.messages(awkward_dir).read(spark))
    )
    plan = plan_of(staging.stage_warehouse(staging.to_export(silver_df)))
    assert "Exchange" not in plan and not PYTHON_OPERATORS.search(plan)
    assert plan.count("from_json") == 1, "each message is parsed once"


def test_snapshot_pipeline_uses_one_python_operator_and_no_shuffle(
    spark, awkward_dir, plan_of
):
    records_df = feed.flatten_feeds(
        feed.decode_snapshots(dataset.snapshots(awkward_dir).read(spark))
    )
    plan = plan_of(messages.encode_messages(records_df))
    assert "Exchange" not in plan and PYTHON_OPERATORS.findall(plan) == ["InArrow"]


def test_cleaning_filters_are_pushed_down_to_scan(spark, awkward_dir, plan_of):
    plan = plan_of(cleaning.to_silver(dataset.bronze(awkward_dir).read(spark)))
    assert (
        "LessThanOrEqual(delay_seconds,7200)" in plan and "IsNotNull(stop_id)" in plan
    )
    assert "kafka_timestamp" not in get_scanned_columns(plan)


def test_flatten_prunes_unused_nested_fields(spark, awkward_dir, plan_of):
    assert not {"id", "departure", "time"} & get_scanned_columns(
        plan_of(QUERIES["feed_flatten"](spark, awkward_dir))
    )


def test_worst_stops_uses_partial_aggregation_one_shuffle_and_no_global_sort(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["mart_worst_stops"](spark, awkward_dir))
    assert (
        plan.count("Exchange") == 1
        and "partial_sum" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert not {"ingested_at", "processed_at", "stop_sequence"} & get_scanned_columns(
        plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "delay_change_history",
        "estimate_error_by_lead",
        "knock_on_delays",
        "route_daily_trend",
        "route_day_anomalies",
        "route_delay_percentiles",
        "segment_delay_gain",
    ],
)
def test_query_pre_aggregates_before_windows_and_has_no_joins(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert "partial_" in before_first_shuffle
    assert (
        "Join" not in plan
        and "SinglePartition" not in plan
        and plan.count("FileScan") == 1
    )


def test_headway_query_pre_aggregates_and_uses_only_equi_joins(
    spark, awkward_dir, plan_of, monkeypatch
):
    for module in (calls, service):
        monkeypatch.setattr(module, "as_scratch_table", lambda df: df)
    plan = plan_of(QUERIES["headway_regularity"](spark, awkward_dir))
    *above_scans, _ = plan.split("FileScan")
    scan_stages = [fragment.rpartition("Exchange")[2] for fragment in above_scans]
    assert scan_stages and all(
        "partial_" in stage or "functions=[]" in stage for stage in scan_stages
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan
