"""Match observations that have no trip id to scheduled trips."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.functions.identifiers import has_trip_id
from lateline.functions.times import (
    add_seconds,
    time_bucket_index,
    explode_time_buckets,
)
from lateline.operators.sampling import repeat_rows
from lateline.timetable.stop_times import TRIP_KEY, filter_valid_stop_times

_OBSERVATION_COLUMNS = (
    "route_id",
    "stop_id",
    "stop_sequence",
    "delay_seconds",
    "ingested_at",
)
_ANY_SEQUENCE = 0


def match_unnamed_trips(
    silver: DataFrame,
    timetable: DataFrame,
    tolerance: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return each observation that has no trip id, with its best-matching trip and the number of candidate trips.

    A stop time is a candidate if it has the same route, stop and sequence, and its scheduled arrival plus the delay
    is within ``tolerance`` of the poll time. An unset sequence is a wildcard. Candidates are ranked by time
    difference, then smallest trip id, then earliest service date. Duplicate observations are matched once, and
    only against the stop times in their time bucket.
    """
    scheduled = F.col("scheduled_arrival")
    inferred = add_seconds(F.col("ingested_at"), -F.col("delay_seconds").cast("long"))
    observations = silver.filter(~has_trip_id()).groupBy(*_OBSERVATION_COLUMNS).count()
    with_join_keys = observations.withColumns(
        {
            "sequence": F.coalesce("stop_sequence", F.lit(_ANY_SEQUENCE)),
            "slot": time_bucket_index(inferred, 2 * tolerance),
        }
    )
    stop_times = (
        filter_valid_stop_times(timetable)
        .filter((F.col("route_id") != "") & (F.col("stop_id") != ""))
        .distinct()
        .withColumn(
            "sequence",
            F.explode(F.array_distinct(F.array("stop_sequence", F.lit(_ANY_SEQUENCE)))),
        )
        .withColumn(
            "slot",
            explode_time_buckets(
                scheduled - tolerance, scheduled + tolerance, 2 * tolerance
            ),
        )
    )
    joined = with_join_keys.join(
        stop_times.drop("stop_sequence"),
        ["route_id", "stop_id", "sequence", "slot"],
        "left",
    )
    distance = F.min(
        F.when(F.abs(inferred - scheduled) <= tolerance, F.abs(inferred - scheduled))
    )
    candidates = joined.groupBy(*observations.columns, *TRIP_KEY).agg(
        distance.alias("distance")
    )
    best_match = F.min(
        F.when(F.col("distance").isNotNull(), F.struct("distance", *TRIP_KEY))
    )
    matched = candidates.groupBy(*observations.columns).agg(
        best_match["trip_id"].alias("matched_trip_id"),
        best_match["service_date"].alias("service_date"),
        F.count("distance").alias("candidate_trips"),
    )
    return repeat_rows(matched, "count").drop("count")
