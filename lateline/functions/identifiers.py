"""Normalization and validation of the feed's identifiers."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lateline.schemas import ID_COLUMNS

# If a string contains none of these, its only whitespace is single spaces.
_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")


def normalize_route(route_id: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, then trim and uppercase the route id.

    The regex is expensive, so it only runs on the few ids that need it.
    """
    has_irregular_whitespace = reduce(
        or_, (route_id.contains(whitespace) for whitespace in _IRREGULAR_WHITESPACE)
    )
    return F.upper(
        F.trim(
            F.when(
                has_irregular_whitespace, F.regexp_replace(route_id, r"\s+", " ")
            ).otherwise(route_id)
        )
    )


def normalize_stop(stop_id: Column) -> Column:
    """Trim leading and trailing spaces. Case is preserved because stop ids are case-sensitive."""
    return F.trim(stop_id)


def has_ids() -> Column:
    """Return whether the trip, route and stop ids are all non-null. Empty strings count as present."""
    return reduce(and_, (F.col(name).isNotNull() for name in ID_COLUMNS))


def has_trip_id() -> Column:
    """Return whether the trip id is non-empty. The feed sends an empty string when the trip is unknown."""
    return F.col("trip_id") != ""
