"""Protobuf wire format helpers for feed snapshots, independent of the library's decoder and its schema."""

import io
from collections import defaultdict


def entity(
    trip: str | None, route: str | None, stops: list[dict], entity_id: str | None = "e"
) -> dict:
    """Build a decoded feed entity with a trip update."""
    return {
        "id": entity_id,
        "trip_update": {
            "trip": {"trip_id": trip, "route_id": route},
            "stop_time_update": stops,
        },
    }


def stop_update(
    stop="S1", sequence=1, arrival: dict | None = None, departure: dict | None = None
) -> dict:
    return {
        "stop_id": stop,
        "stop_sequence": sequence,
        "arrival": arrival,
        "departure": departure,
    }


def stop_time_event(delay: int | None = None, time: int | None = None) -> dict:
    return {"delay": delay, "time": time}


def encode_feed(entities: list[dict], timestamp: int | None = None) -> bytes:
    """Serialize decoded entities as a ``FeedMessage``. Fields that are None are left unset."""
    header = field(1, "2.0") + field(3, timestamp)
    return field(1, header) + b"".join(
        field(2, _encode_entity(feed_entity)) for feed_entity in entities
    )


def field(field_number: int, value: int | str | bytes | None) -> bytes:
    """Encode an integer as a varint field, and a string or bytes as a length-delimited field."""
    if value is None:
        return b""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value % 2**64)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_entity(feed_entity: dict) -> bytes:
    update = feed_entity["trip_update"]
    if update is None:
        vehicle_position = field(4, field(5, 1_700_000_000))
        return field(1, feed_entity["id"]) + vehicle_position
    trip = update["trip"] and field(1, update["trip"]["trip_id"]) + field(
        5, update["trip"]["route_id"]
    )
    stops = b"".join(
        field(2, _encode_stop_update(stop)) for stop in update["stop_time_update"]
    )
    return field(1, feed_entity["id"]) + field(3, field(1, trip) + stops)


def _encode_stop_update(stop: dict) -> bytes:
    events = field(2, _encode_event(stop["arrival"])) + field(
        3, _encode_event(stop["departure"])
    )
    return field(1, stop["stop_sequence"]) + events + field(4, stop["stop_id"])


def _encode_event(event: dict | None) -> bytes | None:
    return event and field(1, event["delay"]) + field(2, event["time"])


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def read_fields(payload: bytes) -> dict[int, list[int | bytes]]:
    """Parse a message's top-level values, grouped by field number. Raise ``ValueError`` if it is malformed."""
    stream = io.BytesIO(payload)
    fields = defaultdict(list)
    while stream.tell() < len(payload):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if field_number == 0 or wire_type not in (0, 1, 2, 5):
            raise ValueError("not a field")
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        else:
            fields[field_number].append(
                _read(stream, {1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            )
    return fields


def _read_varint(stream: io.BytesIO) -> int:
    [byte] = _read(stream, 1)
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)


def _read(stream: io.BytesIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise ValueError("cut short")
    return data
