"""Edge-case tests for the column expressions."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from lateline.functions import times
from lateline.functions.delays import DEFAULT_DELAY_RULES, DelayRules, to_minutes
from lateline.functions.identifiers import normalize_route, normalize_stop
from lateline.functions.ratios import clamp, rounded_ratio
from tests.support.awkward import THRESHOLDS
from tests.support.compare import collect_tuples
from tests.support.rows import categorize_delay, make_df


def assert_maps(spark, column_fn, input_type, expected):
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert (
        dict(collect_tuples(input_df.select("value", column_fn(F.col("value")))))
        == expected
    )


def round_ratio(numerator, denominator):
    return float(
        (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def test_category_upper_bounds_are_inclusive_and_null_delay_is_severe(spark):
    assert_maps(
        spark,
        DEFAULT_DELAY_RULES.category,
        "int",
        {delay: categorize_delay(delay) for delay in (*THRESHOLDS, None)},
    )


def test_category_thresholds_are_configurable(spark):
    rules = DelayRules(category_bounds=(30, 60, 90))
    assert_maps(
        spark,
        rules.category,
        "int",
        {30: "on_time", 31: "minor", 90: "moderate", 91: "severe"},
    )


def test_is_delayed_only_above_60_seconds(spark):
    assert_maps(
        spark,
        DEFAULT_DELAY_RULES.is_delayed,
        "int",
        {60: False, 61: True, -61: False, None: False},
    )


def test_to_minutes_rounds_exactly_across_valid_delay_range(spark):
    delays = [*range(-3600, 7201), -(2**31), 2**31 - 1]
    assert_maps(
        spark, to_minutes, "int", {delay: round_ratio(delay, 60) for delay in delays}
    )


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (201, 200),
        (-201, 200),
        (1, 3),
        (1, 8),
        (-1, 8),
        (10**15 + 5 * 10**12 - 1, 10**15),
    ]
    ratios_df = make_df(spark, "a bigint, b bigint", [*pairs, (1, 0)]).select(
        rounded_ratio(F.col("a"), F.col("b"))
    )
    assert collect_tuples(ratios_df) == [
        *((round_ratio(*pair),) for pair in pairs),
        (None,),
    ]


def test_clamp_preserves_null(spark):
    assert_maps(
        spark,
        lambda value: clamp(value, 0.0, 1.0),
        "double",
        {-1.0: 0.0, 0.5: 0.5, 2.0: 1.0, None: None},
    )


def test_normalize_route_collapses_whitespace_and_uppercases(spark):
    expected = {
        "  2  64 d a ": "2 64 D A",
        "a\t\r\n\v\fb": "A B",
        "é ß": "É SS",
        " \t": "",
        None: None,
    }
    assert_maps(spark, normalize_route, "string", expected)


def test_normalize_stop_trims_only_spaces(spark):
    assert_maps(spark, normalize_stop, "string", {"  aB 1 ": "aB 1", "\ta ": "\ta "})


def test_parse_iso_assumes_utc_without_offset(spark):
    valid_cases = {
        "2026-05-01T08:00:00": datetime(2026, 5, 1, 8),
        "2026-05-01 08:00:00.25": datetime(2026, 5, 1, 8, 0, 0, 250_000),
        "2026-05-01T08:00:00Z": datetime(2026, 5, 1, 8),
        "2026-05-01T00:30:00.000001+01:00": datetime(2026, 4, 30, 23, 30, 0, 1),
        "2026-05-01T08:00:00-03:30": datetime(2026, 5, 1, 11, 30),
        # This timestamp falls in a DST gap in the session time zone.
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    invalid_cases = dict.fromkeys(
        ["", "junk", "2026", "now", "08:00:00", "2026-02-30T08:00:00", None]
    )
    assert_maps(spark, times.parse_iso, "string", valid_cases | invalid_cases)


def test_timestamps_are_formatted_with_microsecond_precision(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 0, micros) for micros in (0, 1, 120_000, 999_999)
    ]
    expected = {ts: ts.isoformat(" ", "microseconds") for ts in timestamps}
    assert_maps(spark, times.format_micros, "timestamp_ntz", expected | {None: None})


def test_hours_and_time_buckets_align_to_utc_boundaries(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 59, 59, 999_999),
        datetime(2026, 11, 1, 1),
        datetime(1969, 12, 31, 23, 30),
    ]
    hour_starts = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert_maps(spark, times.start_of_hour, "timestamp_ntz", hour_starts | {None: None})
    assert_maps(
        spark,
        lambda ts: times.time_bucket_start(ts, timedelta(hours=1)),
        "timestamp_ntz",
        hour_starts,
    )


def test_durations_ignore_dst_transitions(spark):
    dst_interval = (datetime(2026, 3, 8), datetime(2026, 3, 8, 4, 0, 0, 999_999))
    df = make_df(spark, "start timestamp_ntz, end timestamp_ntz", [dst_interval])
    durations_df = df.select(
        times.seconds_between(df.start, df.end), times.micros_between(df.start, df.end)
    )
    assert collect_tuples(durations_df) == [(14_400, 14_400_999_999)]
