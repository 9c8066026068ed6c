"""Tests for timetable comparisons at time window boundaries, with hand-calculated expected results."""

from lateline import schemas
from lateline.timetable import headways, missed, stop_times, transfers, unnamed
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    START_TIME,
    time_at,
    make_df,
    planned_call,
    make_silver_df,
    silver_row,
)

MICROSECOND = 1 / 60e6


def make_timetable_df(spark, calls):
    return make_df(spark, schemas.TIMETABLE_SCHEMA, calls)


def test_delays_are_matched_within_window_and_forward_filled(spark):
    calls = [
        planned_call(time_at(10 * sequence), sequence=sequence)
        for sequence in range(1, 6)
    ]
    calls += [
        planned_call(time_at(99), sequence=2),
        planned_call(None, sequence=6),
        planned_call(trip=""),
    ]
    observations = [
        (1, -50 - MICROSECOND, 5),
        (2, -40, 60),
        (2, 19, 0),
        (3, 150 + MICROSECOND, 5),
    ]
    observations += [(4, 39, 900), (4, 160, -120), (4, 160, -60)]
    silver_df = make_silver_df(
        spark,
        [
            silver_row(delay, time_at(minute), sequence=sequence)
            for sequence, minute, delay in observations
        ],
    )
    result_df = stop_times.compute_actual_arrivals(
        make_timetable_df(spark, calls), silver_df
    )
    expected = [
        (1, "unknown", None),
        (2, "reported", time_at(21)),
        (3, "carried", time_at(31)),
    ]
    expected += [(4, "reported", time_at(39)), (5, "carried", time_at(49))]
    assert_same_rows(
        result_df.select("stop_sequence", "source", "actual_arrival"), expected
    )


def test_flags_trips_unobserved_in_window_as_missed_and_counts_polls_across_midnight(
    spark,
):
    start, end = 950, 970
    observed_minutes = {
        "first": start - 60,
        "last": end + 120,
        "early": start - 60 - MICROSECOND,
        "late": end + 120 + MICROSECOND,
    }
    calls = [
        planned_call(time_at(minute), trip, sequence=minute)
        for trip in observed_minutes
        for minute in (start, end, end)
    ]
    rows = [
        silver_row(time=time_at(minute), trip=trip)
        for trip, minute in observed_minutes.items()
    ]
    rows += [silver_row(time=None, trip="late")]
    rows += [
        silver_row(time=time_at(minute), trip="")
        for minute in (start - 1, start, start, 960, end, end + 1)
    ]
    result_df = missed.find_missed_trips(
        make_timetable_df(spark, calls), make_silver_df(spark, rows)
    )
    assert_same_rows(
        result_df,
        [
            (trip, START_TIME.date(), "R1", time_at(start), time_at(end), 2, 3)
            for trip in ("early", "late")
        ],
    )


def test_unnamed_observation_matches_nearest_trip_by_delay_adjusted_time(spark):
    calls = [
        *[planned_call(time_at(0), "b")] * 2,
        planned_call(time_at(20), "a"),
        planned_call(time_at(9), "c", sequence=2),
    ]
    cases = [
        (600, time_at(19), 1, "b", 2),
        (0, time_at(10), 1, "a", 2),
        (0, time_at(10), None, "c", 3),
        (0, time_at(10), 0, "c", 3),
    ]
    cases += [
        (0, time_at(50), 1, "a", 1),
        (0, time_at(50 + MICROSECOND), 1, None, 0),
        *[(0, None, 1, None, 0)] * 2,
    ]
    rows = [
        silver_row(delay, time, trip="", sequence=sequence)
        for delay, time, sequence, *_ in cases
    ]
    result_df = unnamed.match_unnamed_trips(
        make_silver_df(spark, [*rows, silver_row()]), make_timetable_df(spark, calls)
    )
    columns = (
        "delay_seconds",
        "ingested_at",
        "stop_sequence",
        "matched_trip_id",
        "candidate_trips",
    )
    assert_same_rows(result_df.select(*columns), cases)


def test_transfer_uses_first_call_in_window_and_is_missed_when_gap_is_under_two_minutes(
    spark,
):
    connections = [("soon", "B", 1), ("kept", "B", 2), ("later", "B", 9)]
    connections += [("lost", "C", 30), ("unseen", "D", 5), ("far", "E", 31)]
    calls = [
        planned_call(time_at(-5), "feeder", "A", "start"),
        planned_call(time_at(0), "feeder", "A", "hub", 2),
    ]
    for trip, route, minute in connections:
        calls += [
            planned_call(time_at(minute), trip, route, "hub"),
            planned_call(time_at(90), trip, route, trip, 2),
        ]
    rows = [
        silver_row(300, trip="feeder", sequence=2),
        silver_row(300, trip="kept"),
        silver_row(-1381, trip="lost"),
    ]
    result_df = transfers.compute_transfer_outcomes(
        stop_times.compute_actual_arrivals(
            make_timetable_df(spark, calls), make_silver_df(spark, rows)
        )
    )
    expected = [("B", 1, 1, 0, 0.0), ("C", 1, 1, 1, 100.0), ("D", 1, 0, 0, None)]
    assert_same_rows(result_df, [("hub", "A", *row) for row in expected])


def test_headway_adherence_allows_fifty_percent_deviation_and_includes_routes_without_headways(
    spark,
):
    # (scheduled minute, delay) pairs. Actual headways are 300, 900, 299, 901 and -60 seconds, then one is unknown.
    trips = [
        (0, 400),
        (10, 100),
        (20, 400),
        (30, 99),
        (40, 400),
        (50, -260),
        (60, None),
        (120, 5),
        (120, 5),
    ]
    calls = [
        planned_call(time_at(5), "back", "A", "here"),
        planned_call(time_at(9), "back", "A", "behind", 2),
    ]
    calls += [
        planned_call(time_at(5), "lone", "B", "here"),
        planned_call(time_at(9), "lone", "B", "ahead", 2),
    ]
    rows = []
    for trip, (minute, delay) in zip("abcdefghi", trips):
        calls += [
            planned_call(time_at(minute), trip, "A", "here"),
            planned_call(time_at(minute + 4), trip, "A", "ahead", 2),
        ]
        rows += [silver_row(delay, time_at(minute), trip=trip)] if delay else []
    result_df = headways.compute_headway_adherence(
        stop_times.compute_actual_arrivals(
            make_timetable_df(spark, calls), make_silver_df(spark, rows)
        )
    )
    assert_same_rows(
        result_df,
        [
            ("A", 6, 2, 5, 2, 1, 600.0, 372.4, 40.0),
            ("B", 0, 0, 0, 0, 0, None, None, None),
        ],
    )
