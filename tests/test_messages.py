"""Tests for encoding, parsing and validating JSON messages. All malformed payloads are synthetic."""

import json

from pyspark.sql import functions as F

from lateline import schemas
from lateline.operators import messages
from tests.support.compare import collect_tuples
from tests.support.rows import START_TIME, make_df, message, record

VALID_RECORD = record(61)
VALID_PAYLOAD = json.dumps(VALID_RECORD).encode()
NON_OBJECT_PAYLOADS = [
    b" ",
    b"oops",
    b"null",
    b"7",
    VALID_PAYLOAD[:-1],
    b"[" + VALID_PAYLOAD + b"]",
    VALID_PAYLOAD + b"x",
    b"{'a': 1}",
    b'{"a": "\xff"}',
]
NON_OBJECT_PAYLOADS += [
    VALID_PAYLOAD.replace(b"61", b"061"),
    *(VALID_PAYLOAD.replace(b"T1", text) for text in (b"\xff", b"\n", b"\\")),
]
NON_OBJECT_PAYLOADS += [
    VALID_PAYLOAD + suffix
    for suffix in (
        b",null]",
        b",{}] junk",
        b"," + VALID_PAYLOAD,
        b"," + VALID_PAYLOAD + b"]",
        b"]",
    )
]


def topic(spark, payloads):
    return make_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        [message(payload, message_id) for message_id, payload in enumerate(payloads)],
    )


def parse_payloads(spark, payloads):
    return (
        messages.parse_messages(topic(spark, payloads))
        .drop("kafka_timestamp")
        .toArrow()
        .to_pylist()
    )


def test_records_round_trip_through_json(spark):
    records = [
        VALID_RECORD,
        record(-(2**31), trip='"\\\n\t', route="É \U0001f68c", stop=""),
        dict.fromkeys(VALID_RECORD),
    ]
    encoded_df = messages.encode_messages(make_df(spark, schemas.RECORD, records))
    assert [json.loads(payload) for (payload,) in collect_tuples(encoded_df)] == records
    parsed_df = messages.parse_messages(
        encoded_df.withColumn("message_time", F.localtimestamp())
    )
    assert parsed_df.drop("kafka_timestamp").toArrow().to_pylist() == records


def test_numeric_type_mismatch_nulls_only_that_field(spark):
    payloads = [
        VALID_RECORD | {"delay_seconds": value}
        for value in ("12", 1.5, 2.0, 2**31, True, [1], {"a": {"b": 1}})
    ]
    assert parse_payloads(spark, payloads) == [
        VALID_RECORD | {"delay_seconds": None}
    ] * len(payloads)


def test_parses_only_exact_top_level_keys(spark):
    payload = {"TRIP_ID": "loud", "inner": {"route_id": "deep"}, "stop_id": 7}
    assert parse_payloads(spark, [payload]) == [
        dict.fromkeys(VALID_RECORD) | {"stop_id": "7"}
    ]


def test_empty_or_non_object_payload_yields_null_row_categorized_as_severe(spark):
    payloads = [None, b"", b"{}", *NON_OBJECT_PAYLOADS]
    assert collect_tuples(messages.to_bronze(topic(spark, payloads))) == [
        (*[None] * 6, START_TIME, "severe")
    ] * len(payloads)


def test_invalid_message_reports_first_matching_reason_and_preserves_payload(spark):
    invalid_cases = [
        (None, "empty", None),
        (b"", "empty", None),
        *((payload, "not_object", None) for payload in NON_OBJECT_PAYLOADS),
        (
            VALID_RECORD | {"trip_id": None, "stop_id": 7},
            "wrong_type",
            "trip_id,stop_id",
        ),
        (
            VALID_RECORD | {"stop_sequence": 1.0, "delay_seconds": 2**31},
            "wrong_type",
            "stop_sequence,delay_seconds",
        ),
        (VALID_RECORD | {"delay_seconds": 2**31}, "wrong_type", "delay_seconds"),
        (VALID_RECORD | {"ingested_at": None}, "missing_field", "ingested_at"),
        ({}, "missing_field", ",".join(VALID_RECORD)),
    ]
    valid_payloads = [
        VALID_RECORD,
        VALID_RECORD
        | {"extra": 1, "trip_id": "", "ingested_at": "junk", "delay_seconds": -(2**31)},
    ]
    invalid_df = messages.faulty_messages(
        topic(spark, [payload for payload, *_ in invalid_cases] + valid_payloads)
    )
    actual = collect_tuples(
        invalid_df.orderBy("message_id").select("message_value", "reason", "bad_fields")
    )
    assert actual == [
        (message(payload)["message_value"], *expected_error)
        for payload, *expected_error in invalid_cases
    ]
