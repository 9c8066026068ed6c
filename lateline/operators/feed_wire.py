"""Decode the subset of GTFS-Realtime used by the jobs, running the protobuf runtime inside Spark tasks.

Messages are converted to Arrow field by field, so fields the caller does not request are never converted.
This module is shipped to the executors with the task, so it imports nothing else from the package.
"""

from collections.abc import Iterator
from itertools import accumulate, chain
from operator import attrgetter

import pyarrow as pa

OK = "ok"
MISSING = "missing"
EMPTY = "empty"
CORRUPT = "corrupt"

# Field numbers and types of the public GTFS-Realtime specification. All other fields are skipped.
PROTO_SCHEMA = {
    "FeedMessage": [(1, "header", "FeedHeader"), (2, "entity", "repeated FeedEntity")],
    "FeedHeader": [(1, "gtfs_realtime_version", "string"), (3, "timestamp", "uint64")],
    "FeedEntity": [(1, "id", "string"), (3, "trip_update", "TripUpdate")],
    "TripUpdate": [
        (1, "trip", "TripDescriptor"),
        (2, "stop_time_update", "repeated StopTimeUpdate"),
    ],
    "TripDescriptor": [(1, "trip_id", "string"), (5, "route_id", "string")],
    "StopTimeUpdate": [
        (1, "stop_sequence", "uint32"),
        (2, "arrival", "StopTimeEvent"),
        (3, "departure", "StopTimeEvent"),
        (4, "stop_id", "string"),
    ],
    "StopTimeEvent": [(1, "delay", "int32"), (2, "time", "int64")],
}

# Approximate number of bytes to decode at a time. Snapshots take many times more memory as Python objects.
_CHUNK_BYTES = 128 * 1024


def build_feed_message_class() -> type:
    """Build the ``FeedMessage`` class from ``PROTO_SCHEMA``, so no generated bindings are needed."""
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    except ImportError as error:
        raise ImportError(
            "decoding feed snapshots needs the protobuf package on every executor"
        ) from error

    field_proto = descriptor_pb2.FieldDescriptorProto
    # Edition 2023 tracks field presence (unset vs. zero) and rejects strings that are not valid UTF-8.
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="feed.proto", syntax="editions", edition="EDITION_2023"
    )
    for message_name, fields in PROTO_SCHEMA.items():
        message = file_proto.message_type.add(name=message_name)
        for number, name, declaration in fields:
            repeated, _, type_name = declaration.rpartition(" ")
            label = (
                field_proto.LABEL_REPEATED if repeated else field_proto.LABEL_OPTIONAL
            )
            field = message.field.add(name=name, number=number, label=label)
            if type_name in PROTO_SCHEMA:
                field.type, field.type_name = field_proto.TYPE_MESSAGE, f".{type_name}"
            else:
                field.type = field_proto.Type.Value(f"TYPE_{type_name.upper()}")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("FeedMessage"))


def decode_batches(
    batches: Iterator[pa.RecordBatch], entities: pa.ListType
) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` with ``status, decode_error, feed_timestamp`` and an ``entity`` column of the given type."""
    feed_class = build_feed_message_class()
    for chunk in chain.from_iterable(map(_pieces, batches)):
        statuses, errors, feeds = zip(
            *(
                _parse_feed(feed_class, content)
                for content in chunk["content"].to_pylist()
            )
        )
        failed_mask = pa.array([status != OK for status in statuses])
        yield (
            chunk.append_column("status", pa.array(statuses))
            .append_column("decode_error", pa.array(errors, pa.string()))
            .append_column(
                "feed_timestamp",
                _extract_field(
                    [feed.header for feed in feeds], "timestamp", pa.int64()
                ),
            )
            .append_column(
                "entity",
                _to_list_array([feed.entity for feed in feeds], entities, failed_mask),
            )
            .drop_columns("content")
        )


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows_per_chunk = max(1, batch.num_rows * _CHUNK_BYTES // max(1, batch.nbytes))
    return (
        batch.slice(start, rows_per_chunk)
        for start in range(0, batch.num_rows, rows_per_chunk)
    )


def _parse_feed(feed_class: type, content: bytes | None) -> tuple:
    """Return ``(status, error, feed)``. The feed is an empty message unless the entire content was parsed."""
    from google.protobuf.message import DecodeError

    if not content:
        return MISSING if content is None else EMPTY, None, feed_class()
    try:
        return OK, None, feed_class.FromString(content)
    except (DecodeError, UnicodeDecodeError) as error:
        return CORRUPT, str(error), feed_class()


def _extract_field(messages: list, name: str, kind: pa.DataType) -> pa.Array:
    """Extract a field from each message. Values that are unset or overflow Spark's signed integers become null."""
    values = list(map(attrgetter(name), messages))
    if pa.types.is_list(kind):
        return _to_list_array(values, kind)
    null_mask = pa.array(
        [not message.HasField(name) for message in messages], pa.bool_()
    )
    if pa.types.is_struct(kind):
        return _to_struct_array(values, kind, null_mask)
    if pa.types.is_integer(kind) and max(values, default=0) >= (
        limit := 2 ** (kind.bit_width - 1)
    ):
        values = [value if value < limit else None for value in values]
    return pa.array(values, kind, mask=null_mask)


def _to_list_array(
    lists: list, kind: pa.ListType, null_mask: pa.Array | None = None
) -> pa.Array:
    offsets = pa.array(accumulate(map(len, lists), initial=0), pa.int32())
    values = _to_struct_array(
        [item for items in lists for item in items[:]], kind.value_type
    )
    return pa.ListArray.from_arrays(offsets, values, kind, mask=null_mask)


def _to_struct_array(
    messages: list, kind: pa.StructType, null_mask: pa.Array | None = None
) -> pa.Array:
    columns = [_extract_field(messages, field.name, field.type) for field in kind]
    return pa.StructArray.from_arrays(columns, fields=list(kind), mask=null_mask)
