"""Explicit schemas for every layer. Readers always pass one, so schema inference is never used.

All timestamps are TIMESTAMP_NTZ values in UTC.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _trip_update(**events: StructType) -> StructType:
    stop_updates = ArrayType(_struct(stop_id=_TEXT, stop_sequence=_INT, **events))
    return _struct(
        trip=_struct(trip_id=_TEXT, route_id=_TEXT), stop_time_update=stop_updates
    )


def decoded_feed(entities: ArrayType) -> StructType:
    """Return the schema of one decoded poll with the given entity array type."""
    return _struct(feed_id=_LONG, fetched_at=_TIME, entity=entities)


ID_COLUMNS = ("trip_id", "route_id", "stop_id")

# A raw feed response, and the error record written when it cannot be processed.
SNAPSHOT = _struct(snapshot_id=_LONG, content=BinaryType(), fetched_at=_TIME)
FAILED_SNAPSHOT = _struct(
    snapshot_id=_LONG, fetched_at=_TIME, path=_TEXT, status=_TEXT, decode_error=_TEXT
)

# A decoded snapshot before flattening. Fields that the feed left unset are null.
_STOP_EVENT = _struct(delay=_INT, time=_LONG)
ENTITIES = ArrayType(
    _struct(
        id=_TEXT, trip_update=_trip_update(arrival=_STOP_EVENT, departure=_STOP_EVENT)
    )
)
DECODED_FEED = decoded_feed(ENTITIES)
DECODE_OUTCOME = _struct(status=_TEXT, decode_error=_TEXT, feed_timestamp=_LONG)

# Pruned entity schemas. Spark cannot prune fields through two array levels, so readers request these explicitly.
_DELAY = _struct(delay=_INT)
ARRIVAL_DELAYS = ArrayType(_struct(trip_update=_trip_update(arrival=_DELAY)))
BOTH_DELAYS = ArrayType(
    _struct(trip_update=_trip_update(arrival=_DELAY, departure=_DELAY))
)

# An observation is the delay reported for one trip at one stop in one poll. It has no primary key.
_OBSERVATION_FIELDS = dict(
    trip_id=_TEXT, route_id=_TEXT, stop_id=_TEXT, stop_sequence=_INT, delay_seconds=_INT
)
_CLEANED_FIELDS = dict(
    _OBSERVATION_FIELDS, delay_minutes=DoubleType(), delay_category=_TEXT
)

RECORD = _struct(**_OBSERVATION_FIELDS, ingested_at=_TEXT)
HOURLY_RECORD = _struct(**_OBSERVATION_FIELDS, ingested_at=_TEXT, poll_hour=_TEXT)
MESSAGE_SCHEMA = _struct(
    message_id=_LONG, message_value=BinaryType(), message_time=_TIME
)
BRONZE_SCHEMA = _struct(
    **_OBSERVATION_FIELDS,
    ingested_at=_TEXT,
    kafka_timestamp=_TIME,
    delay_category=_TEXT
)
SILVER_SCHEMA = _struct(
    **_CLEANED_FIELDS, is_delayed=BooleanType(), ingested_at=_TIME, processed_at=_TIME
)
WAREHOUSE_SCHEMA = _struct(
    **_CLEANED_FIELDS, is_delayed=_TEXT, ingested_at=_TEXT, processed_at=_TEXT
)

# One scheduled stop of a trip. The table has no primary key, and untimed stops have a null arrival.
TIMETABLE_SCHEMA = _struct(
    trip_id=_TEXT,
    service_date=DateType(),
    route_id=_TEXT,
    stop_sequence=_INT,
    stop_id=_TEXT,
    scheduled_arrival=_TIME,
)

# Quarantined records with their rejection reason.
INVALID_MESSAGE_SCHEMA = StructType(
    MESSAGE_SCHEMA.fields + _struct(reason=_TEXT, bad_fields=_TEXT).fields
)
REJECTED_ROW_SCHEMA = StructType(BRONZE_SCHEMA.fields + _struct(reason=_TEXT).fields)
