"""Tests for service metrics against hand-calculated edge cases: overnight trips, outages and missing arrivals."""

from datetime import date

from lateline.network import service
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import time_at, make_silver_df, silver_row

MIDNIGHT = 16 * 60


def simulate_trip(start_minute, delays, days=0, **ids):
    """Build silver rows for a trip with a stop every five minutes. Each minute's poll lists the remaining stops."""
    return [
        silver_row(
            delay,
            time_at(start_minute + minute, days),
            stop=f"s{sequence}",
            sequence=sequence,
            **ids,
        )
        for sequence, delay in enumerate(delays, 1)
        for minute in range(5 * sequence + 1)
    ]


def test_punctuality_deduplicates_calls_across_midnight_and_excludes_zero_delay_from_on_time(
    spark,
):
    result_df = service.compute_punctuality(
        make_silver_df(spark, simulate_trip(MIDNIGHT - 2, [-61, -60, 300, 301, 0]))
    )
    assert collect_tuples(result_df) == [(date(2026, 5, 4), "R1", 5, 1, 2, 1, 1, 50.0)]


def test_overnight_trip_lateness_uses_last_reported_delay_of_each_run(spark):
    def make_overnight_run(day, trip, delays):
        times = (
            time_at(MIDNIGHT - 5, day),
            time_at(MIDNIGHT + 5, day),
            time_at(MIDNIGHT + 9, day),
        )
        return [
            silver_row(delay, time, trip=trip, sequence=n)
            for n, (delay, time) in enumerate(zip(delays, times), 1)
        ]

    rows = [
        row
        for day in (0, 2, 4, 6)
        for row in make_overnight_run(day, "always", [10, 900, 0])
    ]
    rows += [
        row for day in (0, 2) for row in make_overnight_run(day, "twice", [900, 900])
    ]
    assert collect_tuples(
        service.find_habitually_late_trips(make_silver_df(spark, rows))
    ) == [("always", 4, 4, 900, 900.0)]


def test_missing_arrivals_are_excluded_from_delay_gain(spark):
    delay_pairs = [(100, 100 + gain) for gain in (10, 20, 30, 40, 50)] + [
        (0, 3000),
        (3000, 0),
    ]
    rows = [
        row
        for index, delays in enumerate(delay_pairs)
        for row in simulate_trip(0, delays, trip=str(index))
    ]
    assert collect_tuples(
        service.compute_running_time_shortfalls(make_silver_df(spark, rows))
    ) == [("s1", "s2", 6, 5, 30, 50, 2)]


def test_headway_regularity_for_single_vehicle_hourly_and_bunched_routes(spark):
    starts_by_route = {
        "lone": [MIDNIGHT - 2],
        "hourly": [0, 60, 120],
        "bunched": [0, 1, 20],
    }
    rows = [
        row
        for route, starts in starts_by_route.items()
        for n in starts
        for row in simulate_trip(n, [5, 5], trip=f"{route}{n}", route=route)
    ]
    expected = [
        ("lone", 0, 0, 0, None, None, None, None),
        ("hourly", 0, 2, 0, None, None, None, None),
        ("bunched", 2, 0, 0, 600.0, 50.0, 543.0, 243.0),
        ("unnamed", 0, 0, 0, None, None, None, None),
    ]
    continuous_polls = [
        silver_row(time=time_at(minute), trip="", route="unnamed")
        for minute in range(140)
    ]
    assert_same_rows(
        service.compute_headway_regularity(
            make_silver_df(spark, rows + continuous_polls)
        ),
        expected,
    )


def test_feed_outage_does_not_distort_headway_regularity(spark):
    rows = [
        row
        for start in range(0, 120, 10)
        for row in simulate_trip(start, [5] * 5, trip=str(start))
    ]
    observed_rows = [
        row for row in rows if not time_at(52) < row["ingested_at"] < time_at(83)
    ]
    [result] = service.compute_headway_regularity(
        make_silver_df(spark, observed_rows)
    ).collect()
    assert (
        result.avg_headway_seconds,
        result.bunched_pct,
        result.excess_wait_seconds,
    ) == (600, 0, 0)
    assert result.unobserved_gaps > 0
