"""Tests for cleaning, staging and the marts, using 20 rows with hand-computed expected results."""

import pytest

from lateline import schemas
from lateline.operators import cleaning, marts, profiling, staging
from tests.support.awkward import THRESHOLDS
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import bronze_row, make_df, make_silver_df, silver_row

BRONZE_ROWS = [
    *(bronze_row(delay, route="  2  64 d a ", stop=" S1 ") for delay in THRESHOLDS),
    *(bronze_row(30, **{name: None}) for name in ("trip", "route", "stop")),
    bronze_row(None),
    bronze_row(30, trip=""),
    *[bronze_row(120, "2026-05-01T23:30:00.123456", trip=" ", route="r2")] * 2,
    bronze_row(0, "junk", trip="T3", route="   ", stop="", sequence=0),
]


@pytest.fixture
def bronze(spark):
    return make_df(spark, schemas.BRONZE_SCHEMA, BRONZE_ROWS)


@pytest.fixture
def totals(bronze):
    return marts.to_delay_totals(
        staging.stage_warehouse(staging.to_export(cleaning.to_silver(bronze)))
    )


def test_counts_rows_dropped_between_bronze_and_staging(bronze):
    expected = [
        (1, "bronze", 20, 0),
        (2, "with_ids", 17, 3),
        (3, "silver", 14, 3),
        (4, "staging", 13, 1),
    ]
    assert collect_tuples(cleaning.count_rows_after_each_rule(bronze)) == expected


def test_every_rejected_row_has_a_reason(bronze):
    reasons = [
        "null_trip_id",
        "null_route_id",
        "null_stop_id",
        "null_delay",
        "too_early",
        "too_late",
    ]
    assert_same_rows(cleaning.rejected_rows(bronze).select("reason"), zip(reasons))


def test_quartiles_are_not_interpolated(bronze):
    assert collect_tuples(
        profiling.compute_delay_quartiles(cleaning.to_silver(bronze))
    ) == [(14, -60.0, 0.02, 1.02, 5.02, 120.0)]


def test_staging_from_warehouse_matches_staging_from_silver(spark, bronze):
    silver_df = make_df(
        spark, schemas.SILVER_SCHEMA, collect_tuples(cleaning.to_silver(bronze))
    )
    assert_same_rows(
        staging.stage_warehouse(staging.to_export(silver_df)),
        staging.stage_silver(silver_df),
    )


def test_routes_are_sorted_by_mean_delay(totals):
    assert collect_tuples(marts.delay_by_route(totals)) == [
        ("2 64 D A", 10, 6, 10.21, 120.0, 60.0, 2, 2, 4),
        ("R2", 2, 2, 2.0, 2.0, 100.0, 0, 0, 2),
        ("", 1, 0, 0.0, 0.0, 0.0, 0, 0, 0),
    ]


def test_unparseable_timestamps_group_into_null_hour_sorted_last(totals):
    expected = [(8, 10, 6, 10.21, 60.0), (23, 2, 2, 2.0, 100.0), (None, 1, 0, 0.0, 0.0)]
    assert collect_tuples(marts.delay_by_hour(totals)) == expected


def test_worst_stops_requires_min_observations(totals):
    assert collect_tuples(marts.worst_stops(totals)) == [
        ("S1", "2 64 D A", 10, 10.21, 120.0, 2, 20.0)
    ]
    assert marts.worst_stops(totals, min_observations=11).isEmpty()


def test_summary_is_unchanged_by_pre_aggregation(totals):
    expected = [(13, 3, 3, 2, 8.16, 8, 2, 2, 6, 61.54)]
    assert collect_tuples(marts.delay_summary(totals)) == expected
    assert collect_tuples(marts.delay_summary(marts.pre_aggregate(totals))) == expected


def test_worst_stops_breaks_rounded_mean_ties_by_stop_id(spark):
    # Means of 0.025 and 0.03 minutes both round to 0.03.
    rows = [
        silver_row(delay, stop=stop)
        for stop, delay in [("b", 2), ("B", 1), ("B", 2), ("a", 2), ("A", -2)]
    ]
    worst_stops_df = marts.worst_stops(
        marts.to_delay_totals(make_silver_df(spark, rows)), min_observations=1, limit=2
    )
    assert collect_tuples(worst_stops_df.select("stop_id", "avg_delay_minutes")) == [
        ("B", 0.03),
        ("a", 0.03),
    ]
