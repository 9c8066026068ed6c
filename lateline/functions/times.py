"""Parsing, formatting and arithmetic for UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert NTZ values through the session time zone,
which shifts them at DST transitions. The expressions here are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lateline.functions.ratios import integer_divide

MICROS_PER_SECOND = 1_000_000

_ISO_DATE_TIME = r"^ *\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_WHOLE_SECOND_WIDTH = len("2000-01-01 00:00:00")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def utc_now() -> Column:
    """Return the current UTC timestamp, which is constant within a query or micro-batch."""
    return to_utc_ntz(F.current_timestamp())


def parse_iso(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC unless it has an offset. Return null for any other input.

    The format is validated first, because a plain cast would also accept a number as a year.
    """
    is_naive = text.rlike(f"{_ISO_DATE_TIME}(?:{_ISO_SECONDS})? *$")
    has_offset = text.rlike(f"{_ISO_DATE_TIME}{_ISO_SECONDS}{_ISO_OFFSET} *$")
    return F.when(is_naive, text.try_cast("timestamp_ntz")).when(
        has_offset, to_utc_ntz(text.try_cast("timestamp_ltz"))
    )


def format_micros(time: Column, separator: str = " ") -> Column:
    """Format a timestamp with exactly six fractional digits, so that the strings sort chronologically."""
    unpadded = time.cast("string")
    padded = F.concat(
        unpadded,
        F.substr(F.lit(".000000"), F.octet_length(unpadded) - _WHOLE_SECOND_WIDTH + 1),
    )
    return (
        padded if separator == " " else F.replace(padded, F.lit(" "), F.lit(separator))
    )


def start_of_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    origin = F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")
    return origin + (time - origin).cast("interval hour")


def start_of_week(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from start to end, truncating any fraction."""
    return (end - start).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from start to end."""
    return ((end - start).cast("decimal(18, 6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(_epoch(), time)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's time windows."""
    return f"{duration_micros(duration)} microseconds"


def time_bucket_start(time: Column, width: timedelta) -> Column:
    """Return the start of the tumbling window containing the timestamp. Rows with a null timestamp are dropped."""
    return F.window(time, format_duration(width))["start"]


def time_bucket_index(time: Column, width: timedelta) -> Column:
    """Return the timestamp's bucket index, or null for a null timestamp. The index is non-decreasing over time."""
    return integer_divide(
        seconds_between(_epoch(), time), max(1, int(width.total_seconds()))
    )


def explode_time_buckets(start: Column, end: Column, width: timedelta) -> Column:
    """Explode a time range into the indices of the buckets it overlaps, for use as an equi-join key."""
    return F.explode(
        F.sequence(time_bucket_index(start, width), time_bucket_index(end, width))
    )


def add_seconds(time: Column, seconds: Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return time + seconds * F.lit(timedelta(seconds=1))
