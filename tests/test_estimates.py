"""Tests that compare approximate aggregates with exact values computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from lateline.operators import sketches
from lateline.operators.queries import delay_quartiles
from lateline.reports import queries
from tests.support.compare import collect_tuples


@pytest.fixture
def silver(data_dir):
    return pq.read_table(f"{data_dir}/silver_observations.parquet").to_pylist()


def assert_rank_within_tolerance(value, sorted_values, quantile, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank, "the value does not occur"
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def assert_hotspots(hotspots, exact_counts):
    total = exact_counts.total()
    assert {stop for stop, count in exact_counts.items() if count >= 0.002 * total} <= {
        stop for stop, *_ in hotspots
    }
    for stop, estimate, reported_total in hotspots:
        assert exact_counts[stop] >= 0.001 * total
        assert abs(estimate - exact_counts[stop]) <= 0.001 * total
        assert reported_total == total


def test_quartiles(spark, data_dir, silver):
    minutes = sorted(row["delay_minutes"] for row in silver)
    [(count, min_minutes, *quartiles, max_minutes)] = collect_tuples(
        delay_quartiles(spark, data_dir)
    )
    assert (count, min_minutes, max_minutes) == (len(minutes), minutes[0], minutes[-1])
    for value, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
        assert_rank_within_tolerance(value, minutes, quantile, tolerance=0.0001)


def test_stop_percentiles(spark, data_dir, silver):
    delays_by_stop = defaultdict(list)
    for row in silver:
        if row["trip_id"]:
            delays_by_stop[row["stop_id"]].append(row["delay_seconds"])
    actual = collect_tuples(queries.approx_stop_percentiles(spark, data_dir))
    assert {stop: count for stop, count, *_ in actual} == {
        stop: len(values) for stop, values in delays_by_stop.items()
    }
    for stop, _, *percentiles in actual:
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99), strict=True):
            assert_rank_within_tolerance(
                value, sorted(delays_by_stop[stop]), quantile, tolerance=0.01
            )


def test_distinct_counts(spark, data_dir, silver):
    dated_rows = [
        (row["ingested_at"].date(), row)
        for row in silver
        if row["trip_id"] and row["ingested_at"]
    ]
    min_date = min(date for date, _ in dated_rows)
    rows_by_period = defaultdict(list)
    for date, row in dated_rows:
        for period in (
            ("day", date),
            ("week", date - timedelta(date.weekday())),
            ("all", min_date),
        ):
            rows_by_period[period].append(row)
    actual = collect_tuples(queries.approx_distinct_counts(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        period: len(rows) for period, rows in rows_by_period.items()
    }
    for grain, start, _, *estimates in actual:
        exact_counts = [
            len({row[name] for row in rows_by_period[grain, start]})
            for name in ("trip_id", "route_id", "stop_id")
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_severe_hotspots(spark, data_dir, silver):
    exact_counts = Counter(
        row["stop_id"]
        for row in silver
        if row["trip_id"] and row["delay_category"] == "severe"
    )
    assert_hotspots(
        collect_tuples(queries.approx_severe_hotspots(spark, data_dir)), exact_counts
    )


def test_severe_hotspots_when_stop_cardinality_exceeds_sketch_capacity(spark):
    stop_id_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 300 = 1 THEN 'busy' WHEN id % 1200 = 2 THEN 'calm' ELSE hex(id) END"
    severe_df = spark.range(120_000).selectExpr(
        "'T' AS trip_id", "'severe' AS delay_category", f"{stop_id_expr} AS stop_id"
    )
    exact_counts = Counter(severe_df.toArrow()["stop_id"].to_pylist())
    assert_hotspots(
        collect_tuples(sketches.find_severe_hotspots(severe_df)), exact_counts
    )
