"""Serialize records to JSON messages and parse messages into Bronze rows, in both batch and streaming queries."""

import json
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lateline import schemas
from lateline.functions.delays import DEFAULT_DELAY_RULES, DelayRules

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fast path for trivially valid messages: all six keys in order, with short integers and ASCII strings without escapes.
_PLAIN_VALUE_PATTERNS = {
    IntegerType(): r"-?(?:0|[1-9]\d{0,8})",
    StringType(): r'"[ !#-\[\]-~]*+"',
}
_PLAIN_FIELDS_PATTERN = ", ?".join(
    f'"{field.name}": ?{_PLAIN_VALUE_PATTERNS[field.dataType]}'
    for field in schemas.RECORD
)
_PLAIN_MESSAGE_PATTERN = rf"\A\{{{_PLAIN_FIELDS_PATTERN}\}}\z"


def encode_messages(records: DataFrame) -> DataFrame:
    """Serialize each record to ``message_value``, a UTF-8 JSON object with exactly the six record fields."""
    json_text = F.to_json(
        F.struct(*schemas.RECORD.names), {"ignoreNullFields": "false"}
    )
    return records.select(json_text.cast("binary").alias("message_value"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into the six record fields and its Kafka timestamp.

    No message is dropped. A field of the wrong type becomes null without affecting the others. If the value
    is not a JSON object, all six fields are null.
    """
    # A generator blocks predicate pushdown, which would parse the message again for each downstream filter.
    fields = F.inline_outer(F.array("payload"))
    return _with_payload(messages, schemas.RECORD).select(
        fields, F.col("message_time").alias("kafka_timestamp")
    )


def categorize(
    records: DataFrame, rules: DelayRules = DEFAULT_DELAY_RULES
) -> DataFrame:
    """Add the ``delay_category`` of each record."""
    return records.withColumn("delay_category", rules.category(F.col("delay_seconds")))


def to_bronze(
    messages: DataFrame, rules: DelayRules = DEFAULT_DELAY_RULES
) -> DataFrame:
    """Convert each message to a Bronze row."""
    return categorize(parse_messages(messages), rules)


def faulty_messages(messages: DataFrame) -> DataFrame:
    """Return the messages whose fields Bronze would silently set to null or coerce, with their raw bytes and reason.

    ``reason`` is the first of ``empty``, ``not_object``, ``wrong_type`` and ``missing_field`` that applies.
    For the last two, ``bad_fields`` lists every field that is mistyped, missing or null.
    """
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in schemas.RECORD.names]
    )
    field_errors = {
        f"{field.name}_fault": _field_error(field) for field in schemas.RECORD
    }
    # Checking JSON types is slow, so skip it for the vast majority of messages that match the fast-path pattern.
    is_plain = F.col("message_value").cast("string").rlike(_PLAIN_MESSAGE_PATTERN)
    checked = _with_payload(
        messages.filter(~is_plain.eqNullSafe(True)), variant_schema
    ).withColumns(field_errors)
    is_object = F.col("payload").isNotNull()
    reason = (
        F.when(value_bytes() == 0, "empty")
        .when(~is_object, "not_object")
        .when(F.array_contains(F.array(*field_errors), "wrong_type"), "wrong_type")
        .otherwise(F.coalesce(*field_errors))
    )
    bad_fields = [
        F.when(F.col(error).isNotNull(), name)
        for error, name in zip(field_errors, schemas.RECORD.names)
    ]
    error_info = F.struct(
        reason.alias("reason"),
        F.when(is_object, F.concat_ws(",", *bad_fields)).alias("bad_fields"),
    )
    return checked.select(
        *schemas.MESSAGE_SCHEMA.names, F.inline_outer(F.array(error_info))
    ).dropna(subset="reason")


def value_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length("message_value"), F.lit(0)).cast("bigint")


def _with_payload(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add ``payload``: the value parsed with ``schema``, or null if it is not exactly one JSON object.

    On its own, ``from_json`` ignores trailing content after the first object and returns the same result for
    malformed JSON as for ``{}``. Parsing the value as the first element of a two-element array detects both cases.
    The second element is a random sentinel, so a message that closes the array itself cannot forge it.
    """
    json_text = F.try_validate_utf8(F.col("message_value").cast("string"))
    sentinel_key = schema.names[0]
    sentinel = secrets.token_hex(8)
    suffix = F.lit(f",{json.dumps({sentinel_key: sentinel})}]")
    parsed_array = F.from_json(
        F.concat(F.lit("["), json_text, suffix), ArrayType(schema), _STRICT_JSON_OPTIONS
    )
    payload = F.when(
        F.get("payload", 1)[sentinel_key].cast("string") == sentinel,
        F.get("payload", 0),
    )
    return messages.withColumn("payload", parsed_array).withColumn("payload", payload)


def _field_error(field: StructField) -> Column:
    value = F.col("payload")[field.name]
    if field.dataType == IntegerType():
        has_valid_type = (F.schema_of_variant(value) == "BIGINT") & value.try_cast(
            "int"
        ).isNotNull()
    else:
        has_valid_type = F.schema_of_variant(value) == "STRING"
    return F.when(value.isNull() | F.is_variant_null(value), "missing_field").when(
        ~has_valid_type, "wrong_type"
    )
