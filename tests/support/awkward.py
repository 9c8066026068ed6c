"""Small synthetic edge-case tables with skewed keys, heavy duplication, ties, nulls and unusual strings.

The dates include the end of daylight saving time, and trips run past midnight.
"""

import random
from datetime import datetime, timedelta

from lateline import schemas
from tests.support.rows import (
    bronze_row,
    message,
    planned_call,
    record,
    silver_row,
    warehouse_row,
)
from tests.support.wire import encode_feed, entity, stop_time_event, stop_update

# Boundary values on both sides of each delay threshold.
THRESHOLDS = (-3601, -3600, 0, 1, 60, 61, 300, 301, 900, 901, 7200, 7201)

_EVENINGS = [datetime(2026, 10, day, 23) for day in (10, 17, 23, 24, 31)]
_STOPS = ["HUB", "a", "B", "É", "", "s x", "\U0001f68f", "Ａ", "z" * 300]
_ROUTES = ["TRUNK", "TRUNK", "R 1", "É2", ""]
_TRIPS = ["HOT", "HOT", "HOT", "", " ", "t1", "t2", "T2", "t3"]

# Synthetic message payloads that are deliberately malformed.
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"[]",
    b"null",
    b"7",
    b"oops",
    b'{"trip_id": "t',
    b"\xff\xfe",
    b'[{"a": 1}]',
]

_random = random.Random(7)
_pick = _random.choice


def _maybe_edge_case(default: object, *edge_cases: object) -> object:
    return _pick(edge_cases) if _random.random() < 0.08 else default


def _make_observations() -> list[dict]:
    """Generate row builder keyword arguments for trips that report their next two stops in every poll."""
    rows = []
    for evening in _EVENINGS:
        for _ in range(16):
            trip = _pick(_TRIPS)
            route = _pick(_ROUTES)
            delay = _pick((-90, 0, 45, 280, 880))
            stops = _pick((_STOPS, _STOPS[::-1]))[_pick((0, 0, 3)) :]
            start = evening + timedelta(minutes=5 * _random.randrange(40))
            for poll in range(len(stops) - 1):
                delay += _pick((-30, 0, 0, 30, 90))
                time = start + timedelta(
                    minutes=5 * poll, microseconds=_pick((0, 0, 0, 1))
                )
                for stop_index in (poll, poll + 1):
                    stop = _maybe_edge_case(stops[stop_index], "HUB")
                    sequence = _maybe_edge_case(5 * stop_index + 5, None, 0, -1)
                    measurement = dict(
                        delay=_maybe_edge_case(delay, *THRESHOLDS[1:-1]),
                        time=_maybe_edge_case(time, None, start),
                    )
                    rows.append(
                        dict(
                            measurement,
                            trip=trip,
                            route=route,
                            stop=stop,
                            sequence=sequence,
                        )
                    )
    conflicting_rows = [
        row | {"delay": _pick((0, 61, 901)), "stop": _pick(_STOPS)}
        for row in _random.sample(rows, 80)
    ]
    hot_key_row = dict(
        delay=950, time=_EVENINGS[1], trip="HOT", route="TRUNK", stop="HUB", sequence=5
    )
    rows += conflicting_rows + [hot_key_row] * (len(rows) // 2)
    _random.shuffle(rows)
    return rows


def _add_dirty_values(row: dict) -> dict:
    """Return a copy of the observation with random data quality issues that cleaning must handle."""
    time = row["time"] or _EVENINGS[0]
    timestamp_variants = (
        f"{time.isoformat()}Z",
        f"{time.isoformat()}+01:00",
        str(time),
        "",
        "junk",
        "2026-13-41T25:61:00",
    )
    return row | {
        "trip": _maybe_edge_case(row["trip"], None),
        "route": _maybe_edge_case(
            row["route"],
            None,
            row["route"].lower(),
            f" {row['route']}\t\n",
            "r \t 1",
            "r 1",
        ),
        "stop": _maybe_edge_case(
            row["stop"], None, f"  {row['stop']} ", f"\t{row['stop']}"
        ),
        "delay": _maybe_edge_case(row["delay"], None, -3601, 7201, -(2**31), 2**31 - 1),
        "time": _maybe_edge_case(row["time"], *timestamp_variants),
    }


def _make_arrival_time(row: dict) -> datetime:
    lag = _maybe_edge_case(_pick((0.25, 1.5, 30, 30.000001)), -2, 3600, 200_000)
    return (row["time"] or _EVENINGS[0]) + timedelta(seconds=lag)


def _make_bronze_rows(rows: list[dict]) -> list[dict]:
    null_row = bronze_row(
        None, None, _EVENINGS[0], trip=None, route=None, stop=None, sequence=None
    )
    return [
        bronze_row(**_add_dirty_values(row), arrived=_make_arrival_time(row))
        for row in rows
    ] + [null_row] * 3


def _make_warehouse_rows(rows: list[dict]) -> list[dict]:
    overrides = [{name: None} for name in schemas.WAREHOUSE_SCHEMA.names]
    overrides += [{"is_delayed": text} for text in ("TRUE", " t ", "None", "0", "yes")]
    overrides += [{"delay_category": text} for text in ("Severe", "minor ", "unknown")]
    overrides += [
        {"ingested_at": text}
        for text in ("NaT", "2026-03-08 02:30:00", "2026-10-25T01:30:00.5")
    ]
    return [
        warehouse_row(**row)
        | _maybe_edge_case({}, *overrides)
        | _maybe_edge_case({}, *overrides)
        for row in rows
    ]


def _make_messages(rows: list[dict]) -> list[dict]:
    overrides = [
        {"delay_seconds": value}
        for value in ("12", 1.5, 2**31, [1], {"seconds": 3}, True)
    ]
    overrides += [
        {"stop_id": 7},
        {"stop_sequence": 3.0},
        {"TRIP_ID": "other"},
        {"extra": {"trip_id": "inner"}},
    ]
    values = [
        (
            record(**_add_dirty_values(row)) | _maybe_edge_case({}, *overrides),
            _make_arrival_time(row),
        )
        for row in rows
    ]
    values += [(value, _EVENINGS[0]) for value in _MALFORMED_PAYLOADS]
    return [
        message(value, 3 * index, time) for index, (value, time) in enumerate(values)
    ]


def _make_entity(row: dict) -> dict:
    stops = []
    for stop_index in range(_pick((0, 1, 3, 4))):
        arrival_time = _maybe_edge_case(1000 + 60 * stop_index, None, 900)
        arrival = _maybe_edge_case(
            stop_time_event(row["delay"], arrival_time),
            None,
            stop_time_event(),
            stop_time_event(-(2**31)),
        )
        departure = _pick(
            (
                None,
                stop_time_event(5, 1010 + 60 * stop_index),
                stop_time_event(None, 990),
            )
        )
        stops.append(
            stop_update(
                _maybe_edge_case(row["stop"], None),
                _maybe_edge_case(stop_index + 1, None, 0),
                arrival,
                departure,
            )
        )
    stops += _maybe_edge_case([], [stop_update(None, None)])
    without_trip = {
        "id": None,
        "trip_update": {"trip": None, "stop_time_update": stops},
    }
    return _maybe_edge_case(
        entity(row["trip"], row["route"], stops),
        without_trip,
        {"id": "bus", "trip_update": None},
    )


def _make_feeds(rows: list[dict]) -> list[dict]:
    entity_lists = [
        [_make_entity(_add_dirty_values(row)) for row in _random.sample(rows, 4)]
        for _ in range(40)
    ]
    entity_lists += [entity_lists[0]] * 20 + [None, []]
    fetch_times = [
        _pick(_EVENINGS) + timedelta(minutes=_pick((0, 30, 90.001)))
        for _ in entity_lists
    ]
    return [
        dict(feed_id=n, fetched_at=time, entity=entities)
        for n, (time, entities) in enumerate(zip(fetch_times, entity_lists))
    ]


def _make_snapshots(feeds: list[dict]) -> list[dict]:
    """Serialize the feeds and append deliberately invalid responses that yield no records."""
    valid = [
        (
            None if feed["entity"] is None else encode_feed(feed["entity"]),
            feed["fetched_at"],
        )
        for feed in feeds
    ]
    invalid = [
        (content, _EVENINGS[0])
        for content in (
            b"",
            b"<html>busy</html>",
            b"<html>busy</html>",
            valid[0][0][:-1],
        )
    ]
    return [
        dict(snapshot_id=n, content=content, fetched_at=time)
        for n, (content, time) in enumerate(valid + invalid)
    ]


def _make_timetable_rows(rows: list[dict]) -> list[dict]:
    """Build a timetable near the observed times, with boundary values, null times, duplicates and trips that never ran."""
    calls = []
    for row in rows:
        time = row["time"] or _EVENINGS[0]
        trip = _maybe_edge_case(row["trip"] or "t4", "", "cancelled", "hot")
        minutes = _maybe_edge_case(_pick((0, 2, 5)), 30, -30, 60, -120, 400)
        offset = timedelta(minutes=minutes, seconds=-_pick((0, row["delay"])))
        service_date = (time - timedelta(hours=3)).date() + timedelta(
            _maybe_edge_case(0, 1)
        )
        planned_time = _maybe_edge_case(time + offset, None)
        calls.append(
            planned_call(
                planned_time,
                trip,
                row["route"],
                row["stop"],
                row["sequence"] or 0,
                service_date,
            )
        )
    return calls


_OBSERVATIONS = _make_observations()
_FEEDS = _make_feeds(_OBSERVATIONS)
SILVER_ROWS = [silver_row(**row) for row in _OBSERVATIONS]

TABLES = {
    "feed_snapshots": (schemas.SNAPSHOT, _make_snapshots(_FEEDS)),
    "decoded_feeds": (schemas.DECODED_FEED, _FEEDS),
    "topic_messages": (schemas.MESSAGE_SCHEMA, _make_messages(_OBSERVATIONS)),
    "bronze_observations": (schemas.BRONZE_SCHEMA, _make_bronze_rows(_OBSERVATIONS)),
    "silver_observations": (schemas.SILVER_SCHEMA, SILVER_ROWS),
    "warehouse_observations": (
        schemas.WAREHOUSE_SCHEMA,
        _make_warehouse_rows(_OBSERVATIONS),
    ),
    "timetable": (schemas.TIMETABLE_SCHEMA, _make_timetable_rows(_OBSERVATIONS)),
}
