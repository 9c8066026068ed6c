"""Tests for decoding and flattening feed snapshots. All snapshots, including the corrupt ones, are synthetic."""

import ctypes

import pyarrow.parquet as pq

from lateline import schemas
from lateline.operators import feed
from lateline.operators.queries import feed_decode
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import START_TIME, make_df, write_rows
from tests.support.wire import (
    encode_feed,
    entity,
    stop_time_event,
    field,
    read_fields,
    stop_update,
)

NULL_METRICS = (None,) * 5
POLL_TIMESTAMP = "2026-05-04T08:00:00.000000"
TRIP = entity(
    "T1",
    "r 1",
    [
        stop_update("S1", 1, stop_time_event(-30, 99)),
        stop_update("S2", 2, stop_time_event(100), stop_time_event(5)),
    ],
)


def snapshots(*contents):
    return [
        dict(snapshot_id=snapshot_id, content=content, fetched_at=START_TIME)
        for snapshot_id, content in enumerate(contents)
    ]


def decode(spark, *contents, entities=schemas.ENTITIES):
    return feed.decode_snapshots(
        make_df(spark, schemas.SNAPSHOT, snapshots(*contents)), entities
    )


def reference_snapshot_stats(content):
    def read_submessages(messages, field_number):
        return [
            read_fields(child)
            for message in messages
            for child in message[field_number]
        ]

    if not content:
        return "missing" if content is None else "empty", *NULL_METRICS
    try:
        root = [read_fields(content)]
        [header], entities = read_submessages(root, 1), read_submessages(root, 2)
        trips = read_submessages(entities, 3)
        stops = read_submessages(trips, 2)
        delays = [
            ctypes.c_int32(delay).value
            for arrival in read_submessages(stops, 2)
            for delay in arrival[1]
        ]
    except ValueError:
        return "corrupt", *NULL_METRICS
    return (
        "ok",
        max(header[3], default=None),
        len(entities),
        len(trips),
        len(stops),
        sum(delays),
    )


def test_snapshot_stats_match_reference_decoder(spark, data_dir):
    rows = collect_tuples(pq.read_table(f"{data_dir}/feed_snapshots.parquet"))
    expected = [
        (snapshot_id, fetched_at, *reference_snapshot_stats(content))
        for snapshot_id, content, fetched_at in rows
    ]
    assert_same_rows(feed_decode(spark, data_dir), expected)


def test_sample_feeds_round_trip_through_protobuf(spark, sample_dir):
    feeds = [
        entities or []
        for entities in pq.read_table(f"{sample_dir}/decoded_feeds.parquet")[
            "entity"
        ].to_pylist()
    ]
    # The wire format has no null lists, only empty ones.
    for update in filter(
        None,
        (feed_entity["trip_update"] for entities in feeds for feed_entity in entities),
    ):
        update["stop_time_update"] = update["stop_time_update"] or []
    decoded_df = decode(spark, *map(encode_feed, feeds * 4)).orderBy("snapshot_id")
    assert decoded_df.toArrow()["entity"].to_pylist() == feeds * 4


def test_each_snapshot_is_decoded_independently(spark, tmp_path):
    valid_feed = encode_feed(
        [TRIP, TRIP, {"id": "bus", "trip_update": None}, entity("T2", "R", [])],
        timestamp=77,
    )
    invalid_utf8 = field(2, field(1, b"\xff"))
    contents = (
        None,
        b"",
        valid_feed[:-1],
        valid_feed,
        b"<html>Bad gateway</html>",
        encode_feed([]),
        invalid_utf8,
    )
    write_rows(
        tmp_path / "feed_snapshots.parquet", schemas.SNAPSHOT, snapshots(*contents)
    )
    assert collect_tuples(
        feed_decode(spark, str(tmp_path))
        .orderBy("snapshot_id")
        .drop("snapshot_id", "fetched_at")
    ) == [
        ("missing", *NULL_METRICS),
        ("empty", *NULL_METRICS),
        ("corrupt", *NULL_METRICS),
        ("ok", 77, 4, 3, 4, 140),
        ("corrupt", *NULL_METRICS),
        ("ok", None, 0, 0, 0, 0),
        ("corrupt", *NULL_METRICS),
    ]


def test_corrupt_snapshot_reports_error_and_yields_no_records(spark):
    decoded_df = decode(spark, encode_feed([TRIP, TRIP])[:-1])
    [(status, error)] = collect_tuples(
        feed.failed_snapshots(decoded_df).select("status", "decode_error")
    )
    assert status == "corrupt" and error
    assert feed.flatten_feeds(decoded_df).isEmpty()


def test_unknown_fields_are_skipped(spark):
    content = field(1000, "extension") + encode_feed([TRIP]) + field(9, 1)
    assert collect_tuples(decode(spark, content).select("status", "entity")) == [
        ("ok", [TRIP])
    ]


def test_unset_fields_get_defaults_and_departures_are_ignored(spark):
    stops = [
        stop_update(" S1", 4, stop_time_event(-(2**31))),
        stop_update("S2", 5, None, stop_time_event(500)),
        stop_update("S3", 2**32 - 1, stop_time_event(None, 99)),
        stop_update(None, None),
    ]
    decoded_df = decode(
        spark,
        encode_feed([entity(None, "r 1", stops)]),
        entities=schemas.ARRIVAL_DELAYS,
    )
    expected = [(" S1", 4, -(2**31)), ("S2", 5, 0), ("S3", 0, 0), ("", 0, 0)]
    assert_same_rows(
        feed.flatten_feeds(decoded_df),
        [("", "r 1", *stop, POLL_TIMESTAMP) for stop in expected],
    )


def test_flatten_handles_nulls_at_every_nesting_level(spark):
    entity_lists = [
        None,
        [],
        [None],
        [entity("T", "R", None)],
        [entity("T", "R", [None])],
    ]
    feeds_df = make_df(
        spark,
        schemas.DECODED_FEED,
        [
            (snapshot_id, START_TIME, entities)
            for snapshot_id, entities in enumerate(entity_lists)
        ],
    )
    assert collect_tuples(feed.flatten_feeds(feeds_df)) == [
        ("T", "R", "", 0, 0, POLL_TIMESTAMP)
    ]
