"""Transfer reliability: how often delays cause scheduled connections to be missed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateline.functions.ratios import percent
from lateline.functions.times import time_bucket_index, explode_time_buckets
from lateline.operators.hot_groups import HotKeys
from lateline.sources.scratch import as_scratch_table
from lateline.timetable.stop_times import TRIP_KEY, trip_stop_window

_ARRIVALS_PER_TASK = 2000


def compute_transfer_outcomes(
    stop_times: DataFrame,
    min_transfer: timedelta = timedelta(minutes=2),
    max_transfer: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count scheduled and missed connections per stop and route pair, given the output of ``compute_actual_arrivals``.

    Each arrival connects to the first departure of every other route at that stop scheduled between ``min_transfer``
    and ``max_transfer`` later. A connection is measured only if both actual times are known, and is missed if the
    actual transfer time is less than ``min_transfer``.
    """
    trip_window = trip_stop_window()
    scheduled = F.col("scheduled_arrival")
    adjacent_stops = {
        "alights": F.lag("stop_sequence").over(trip_window),
        "boards": F.lead("stop_sequence").over(trip_window),
    }
    flagged = stop_times.withColumns(
        {name: neighbour.isNotNull() for name, neighbour in adjacent_stops.items()}
    )
    valid_stop_times = as_scratch_table(
        flagged.filter((F.col("route_id") != "") & (F.col("stop_id") != ""))
    )

    arrivals = (
        valid_stop_times.filter("alights")
        .groupBy(
            "stop_id",
            time_bucket_index(scheduled + min_transfer, max_transfer).alias("slot"),
            F.col("route_id").alias("from_route_id"),
            (scheduled + min_transfer).alias("ready"),
            (F.col("actual_arrival") + min_transfer).alias("actually_ready"),
        )
        .count()
    )
    hot_keys = HotKeys(arrivals, ["stop_id", "slot"], _ARRIVALS_PER_TASK)
    candidates = hot_keys.join(
        arrivals,
        _bucket_departures(
            valid_stop_times.filter("boards"), max_transfer - min_transfer, max_transfer
        ),
    )

    ready, count = F.col("ready"), F.col("count")
    is_first = ready.between(scheduled - (max_transfer - min_transfer), scheduled) & ~(
        ready <= F.col("previous")
    ).eqNullSafe(True)
    is_missed = F.col("actual_arrival") < F.col("actually_ready")
    connections = candidates.filter(
        is_first & (F.col("from_route_id") != F.col("to_route_id"))
    )
    totals = connections.groupBy("stop_id", "from_route_id", "to_route_id").agg(
        F.sum(count).alias("connections"),
        F.sum(F.when(is_missed.isNotNull(), count).otherwise(0)).alias("measured"),
        F.sum(F.when(is_missed, count).otherwise(0)).alias("missed"),
    )
    return totals.withColumn("missed_pct", percent(F.col("missed"), F.col("measured")))


def _bucket_departures(
    stop_times: DataFrame, max_wait: timedelta, bucket_width: timedelta
) -> DataFrame:
    """Deduplicate departures by stop, route and time, and explode each into the buckets covering the prior ``max_wait``.

    The ``previous`` departure time lets a join identify the first available departure without ranking candidates.
    """
    scheduled = F.col("scheduled_arrival")
    actual_arrival = F.min(F.struct(*TRIP_KEY, "stop_sequence", "actual_arrival"))[
        "actual_arrival"
    ].alias("actual_arrival")
    departures = stop_times.groupBy(
        "stop_id", F.col("route_id").alias("to_route_id"), scheduled
    ).agg(actual_arrival)
    bucketed = departures.withColumn(
        "slot", explode_time_buckets(scheduled - max_wait, scheduled, bucket_width)
    )
    departure_window = Window.partitionBy("stop_id", "to_route_id", "slot").orderBy(
        scheduled
    )
    return bucketed.withColumn("previous", F.lag(scheduled).over(departure_window))
