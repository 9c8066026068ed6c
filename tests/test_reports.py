"""Tests for reports and audits using small inputs and hand-calculated expected results."""

from lateline import schemas
from lateline.operators import cleaning, staging
from lateline.reports import dashboard, feed_health, feed_rules, routes
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import (
    START_TIME,
    time_at,
    bronze_row,
    make_df,
    make_silver_df,
    silver_row,
    warehouse_row,
)
from tests.support.wire import entity, stop_time_event, stop_update

UNNAMED_TRIP_ROW = silver_row(5000, trip="")


def day(offset):
    return time_at(days=offset).date()


def make_feeds_df(spark, *polls):
    return make_df(
        spark,
        schemas.DECODED_FEED,
        [
            (snapshot_id, START_TIME, entities)
            for snapshot_id, entities in enumerate(polls)
        ],
    )


def test_trailing_week_covers_seven_calendar_days(spark):
    rows = [
        silver_row(delay, time_at(days=offset))
        for offset, delay in [(0, 61), (0, 60), (6, 61), (7, 0), (15, 61)]
    ]
    expected = [(0, 2, 50.0, 2, 50.0, None), (6, 1, 100.0, 3, 200 / 3, None)]
    expected += [(7, 1, 0.0, 2, 50.0, 50.0), (15, 1, 100.0, 1, 100.0, None)]
    result_df = routes.compute_daily_trend(
        make_silver_df(spark, [*rows, UNNAMED_TRIP_ROW, silver_row(time=None)])
    )
    assert_same_rows(
        result_df, [("R1", day(offset), *metrics) for offset, *metrics in expected]
    )


def test_daily_anomaly_requires_deviation_above_five_times_nonzero_spread(spark):
    delays_by_route = {
        "varied": [0, 10, 10, 20, 30, 70, 71, 20, 20],
        "steady": [5, 5, 5, 900],
    }
    rows = [
        silver_row(delay, time_at(days=n), route=route)
        for route, delays in delays_by_route.items()
        for n, delay in enumerate(delays)
    ]
    anomalies_df = routes.detect_daily_anomalies(make_silver_df(spark, rows)).filter(
        "is_anomaly"
    )
    assert collect_tuples(anomalies_df) == [
        ("varied", day(6), 1, 71.0, 20.0, 10.0, True)
    ]


def test_weekly_ranks_allow_ties_and_compare_only_consecutive_weeks(spark):
    cases = [
        (0, "a", 10, 10),
        (0, "b", 30, 10),
        (6, "c", 30, 10),
        (7, "a", 50, 10),
        (7, "b", 99, 9),
        (14, "b", 5, 10),
    ]
    rows = [
        silver_row(delay, time_at(days=n), route=route)
        for n, route, delay, count in cases
        for _ in range(count)
    ]
    result_df = routes.compute_weekly_ranks(make_silver_df(spark, rows)).drop(
        "observations", "avg_delay_seconds"
    )
    expected = [
        (0, "a", 3, None, None),
        (0, "b", 1, None, None),
        (0, "c", 1, None, None),
    ]
    expected += [(7, "a", 1, 3, 2), (14, "b", 1, None, None)]
    assert_same_rows(result_df, [(day(offset), *rest) for offset, *rest in expected])


def test_percentiles_use_nearest_rank_method(spark):
    rows = [*(silver_row(delay) for delay in (-10, 20, 20, 40, 90)), UNNAMED_TRIP_ROW]
    assert collect_tuples(
        routes.compute_delay_percentiles(make_silver_df(spark, rows))
    ) == [("R1", 5, -10, 20, 20, 40, 90, 90)]


def test_low_volume_stops_are_excluded_from_ranking_but_included_in_route_mean(spark):
    stops = [
        ("b", 50, 10),
        ("a", 50, 10),
        ("c", 40, 10),
        ("d", 30, 10),
        ("rare", 1000, 9),
        ("once", -700, 1),
    ]
    rows = [
        silver_row(delay, stop=stop)
        for stop, delay, count in stops
        for _ in range(count)
    ]
    expected = [
        ("R1", 1, "a", 10, 50.0, 200.0),
        ("R1", 2, "b", 10, 50.0, 200.0),
        ("R1", 3, "c", 10, 40.0, 200.0),
    ]
    assert_same_rows(
        routes.rank_worst_stops_per_route(make_silver_df(spark, rows)), expected
    )


def test_heatmap_merges_repeated_dst_hour_into_one_cell(spark):
    times = [
        START_TIME.replace(month=10, day=24, hour=23),
        *(START_TIME.replace(month=10, day=25, hour=n) for n in (0, 1)),
    ]
    cells = collect_tuples(
        dashboard.build_weekly_heatmap(
            make_silver_df(spark, list(map(silver_row, (10, 30, 90), times)))
        )
    )
    assert len(cells) == 168 and (1, 0, 0, 0, None, None) in cells
    assert_same_rows(
        [cell for cell in cells if cell[2]],
        [(7, 0, 1, 0, 0.0, 10.0), (7, 1, 2, 1, 50.0, 60.0)],
    )


def test_histogram_buckets_include_upper_bound(spark):
    rows = [*(silver_row(delay) for delay in (-60, -59, 0, 60, 61)), UNNAMED_TRIP_ROW]
    expected = [(-1, 1, 1, 20.0), (0, 2, 3, 60.0), (1, 1, 4, 80.0), (2, 1, 5, 100.0)]
    assert_same_rows(
        dashboard.build_delay_histogram(make_silver_df(spark, rows)), expected
    )


def test_drilldown_separates_null_hour_from_subtotals_and_counts_distinct_trips(spark):
    result_df = dashboard.compute_drilldown_totals(
        make_silver_df(
            spark, [silver_row(10), silver_row(1000, None), UNNAMED_TRIP_ROW]
        )
    )
    combined = (2, 1, 1, 1, 505.0)
    known_hour = (1, 1, 0, 0, 10.0)
    null_hour = (1, 1, 1, 1, 1000.0)
    expected = [
        ("network", None, None, None, *combined),
        ("route", "R1", None, None, *combined),
    ]
    expected += [
        ("hour", None, None, 8, *known_hour),
        ("hour", None, None, None, *null_hour),
    ]
    expected += [
        ("route_hour", "R1", None, 8, *known_hour),
        ("route_hour", "R1", None, None, *null_hour),
    ]
    assert_same_rows(
        result_df, [*expected, ("route_stop", "R1", "S1", None, *combined)]
    )


def test_missed_polls_equal_whole_gap_minutes_minus_one_even_across_days(spark):
    rows = [
        UNNAMED_TRIP_ROW,
        *(
            silver_row(time=time)
            for time in (
                time_at(0),
                time_at(1.999),
                time_at(3.999),
                time_at(3.999, days=2),
                None,
            )
        ),
    ]
    result_df = (
        feed_health.compute_poll_sizes_and_gaps(make_silver_df(spark, rows))
        .orderBy("ingested_at")
        .drop("ingested_at")
    )
    assert collect_tuples(result_df) == [
        (2, 2, 1, None, None),
        (1, 1, 1, 119, 0),
        (1, 1, 1, 120, 1),
        (1, 1, 1, 172_800, 2879),
    ]


def test_ingest_lag_handles_microseconds_negative_values_and_utc_offsets(spark):
    rows = [
        bronze_row(arrived=time_at(seconds / 60)) for seconds in (-2, 30, 30.000001)
    ] + [bronze_row(time="junk")]
    rows.append(bronze_row(time="2026-05-04T09:00:00+01:00", arrived=time_at(0.025)))
    result_df = feed_health.compute_ingest_lag(
        make_df(spark, schemas.BRONZE_SCHEMA, rows)
    )
    assert_same_rows(result_df, [(START_TIME, 4, 1, 1.5, 30.000001, 30.000001)])


def test_rows_arriving_at_or_after_hour_end_are_late(spark):
    arrivals = [(10, 0, 59.999), (30, 0, 60), (9000, 0, 70), (5, 60, 61), (7, 120, 300)]
    rows = [
        bronze_row(delay, time_at(poll_minute), time_at(arrival_minute))
        for delay, poll_minute, arrival_minute in arrivals
    ]
    expected = [
        (START_TIME, 1, 1, 10.0, 20.0, time_at(60)),
        (time_at(120), 0, 1, None, 7.0, time_at(300)),
    ]
    assert_same_rows(
        feed_health.find_restated_hours(make_df(spark, schemas.BRONZE_SCHEMA, rows)),
        expected,
    )


def test_duplicate_snapshots_reference_earliest_copy_and_ignore_empty_content(spark):
    rows = [
        (5, b"ab", time_at(0)),
        (7, b"ab", time_at(0)),
        (1, b"ab", time_at(2)),
        (2, b"c", time_at(1)),
        (3, b"", START_TIME),
        (4, b"", START_TIME),
    ]
    duplicates_df = feed_health.find_duplicate_snapshots(
        make_df(spark, schemas.SNAPSHOT, rows)
    )
    assert_same_rows(
        duplicates_df, [(7, time_at(0), 5, 0, 2), (1, time_at(2), 5, 120, 2)]
    )


def test_route_spelling_audit_normalizes_only_case_and_ascii_whitespace(spark):
    rows = [
        bronze_row(route=route)
        for route in ("a 1", "a 1", "a 1", " A\t1", "a\xa01", None)
    ]
    expected = [
        ("a 1", "A 1", 3, 2, 75.0),
        (" A\t1", "A 1", 1, 2, 25.0),
        ("a\xa01", "A\xa01", 1, 1, 100.0),
    ]
    assert_same_rows(
        feed_health.audit_route_spellings(make_df(spark, schemas.BRONZE_SCHEMA, rows)),
        expected,
    )


def test_missing_arrivals_bias_published_mean_towards_zero(spark):
    events = [
        (stop_time_event(120), None),
        (stop_time_event(0), None),
        (stop_time_event(), stop_time_event(9)),
        (None, None),
    ]
    feeds_df = make_feeds_df(
        spark, [entity("T1", "r1", [stop_update("S1", 1, *pair) for pair in events])]
    )
    assert collect_tuples(feed_health.compute_arrival_coverage(feeds_df)) == [
        ("R1", 4, 2, 1, 1, 30.0, 60.0)
    ]


def test_each_feed_rule_flags_only_its_own_violation(spark):
    valid_update = stop_update(
        "S1", 1, stop_time_event(7200, 100), stop_time_event(0, 100)
    )
    invalid_cases = [
        [],
        [stop_update("", None, stop_time_event(5))],
        [stop_update("S1", 1, stop_time_event(), None)],
        [stop_update("S1", 1, stop_time_event(5, 100), stop_time_event(5, 99))],
        [stop_update("S1", 1, stop_time_event(7201))],
        [valid_update, valid_update],
        [valid_update, stop_update(None, 2, stop_time_event(5, 99))],
    ]
    invalid_entities = [
        entity(f"t{index}", "R1", stops) for index, stops in enumerate(invalid_cases)
    ]
    duplicate = entity("twice", "R1", [valid_update])
    unnamed = entity("", "R1", [valid_update])
    violations = collect_tuples(
        feed_rules.count_rule_violations(
            make_feeds_df(
                spark,
                [*invalid_entities, duplicate],
                [duplicate, duplicate, unnamed],
                None,
            )
        )
    )
    assert len(violations) == 9 and {row[2:] for row in violations} == {(11, 1, 1)}


def test_counts_derived_values_inconsistent_with_delay_seconds(spark):
    overrides = [
        {},
        {"delay_minutes": 1.0},
        {"delay_category": None},
        *[{"is_delayed": "False"}] * 2,
    ]
    rows = [
        warehouse_row(61) | override
        for override in (*overrides, {"delay_seconds": None})
    ]
    mismatches_df = cleaning.find_derived_column_mismatches(
        staging.stage_warehouse(make_df(spark, schemas.WAREHOUSE_SCHEMA, rows))
    )
    expected = [
        ("delay_minutes", "1.0", "1.02", 1),
        ("delay_category", None, "minor", 1),
    ]
    assert_same_rows(mismatches_df, [*expected, ("is_delayed", "false", "true", 2)])
