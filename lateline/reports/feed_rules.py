"""Data quality checks for GTFS-Realtime compliance. They run on the nested feed, as flattening hides the violations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateline.functions.delays import DEFAULT_DELAY_RULES


def _any_stop(predicate: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda update: F.exists(update.stop_time_update, predicate)


def _is_null_or_empty(column: Column) -> Column:
    return column.isNull() | (column == "")


def _has_no_prediction(stop: Column) -> Column:
    return F.coalesce(
        stop.arrival.delay, stop.arrival.time, stop.departure.delay, stop.departure.time
    ).isNull()


def _has_non_increasing_sequence(update: Column) -> Column:
    stop_sequences = F.array_compact(update.stop_time_update.stop_sequence)
    return stop_sequences != F.sort_array(F.array_distinct(stop_sequences))


def _has_out_of_order_arrivals(update: Column) -> Column:
    arrival_times = F.array_compact(update.stop_time_update.arrival.time)
    return arrival_times != F.sort_array(arrival_times)


# Maps each rule name to a predicate that is true when a single trip update violates it.
_RULES = {
    "trip_not_named": lambda update: _is_null_or_empty(update.trip.trip_id),
    "no_stop_updates": lambda update: F.zeroifnull(
        F.array_size(update.stop_time_update)
    )
    == 0,
    "stop_not_named": _any_stop(
        lambda stop: _is_null_or_empty(stop.stop_id) & stop.stop_sequence.isNull()
    ),
    "stop_without_prediction": _any_stop(_has_no_prediction),
    "departs_before_arriving": _any_stop(
        lambda stop: stop.departure.time < stop.arrival.time
    ),
    "implausible_delay": _any_stop(
        lambda stop: ~DEFAULT_DELAY_RULES.is_plausible(stop.arrival.delay)
    ),
    "sequence_does_not_rise": _has_non_increasing_sequence,
    "arrivals_go_back": _has_out_of_order_arrivals,
}


def count_rule_violations(feeds_df: DataFrame) -> DataFrame:
    """Count trip updates, violations and affected polls per poll date and rule.

    In addition to ``_RULES``, ``trip_listed_again`` counts duplicate updates for a trip within one poll.
    Rules are evaluated map-side, so only daily counts are shuffled.
    """
    updates = F.coalesce(F.array_compact("entity.trip_update"), F.array())
    polls_df = feeds_df.select(
        F.col("fetched_at").cast("date").alias("poll_date"), updates.alias("updates")
    )
    trip_ids = F.filter("updates.trip.trip_id", lambda trip_id: trip_id != "")
    violation_counts = {
        rule: F.array_size(F.filter("updates", predicate))
        for rule, predicate in _RULES.items()
    }
    violation_counts["trip_listed_again"] = F.array_size(trip_ids) - F.array_size(
        F.array_distinct(trip_ids)
    )
    poll_counts_df = polls_df.withColumns(
        violation_counts | {"sent": F.array_size("updates")}
    )
    rule_counts_df = poll_counts_df.unpivot(
        ["poll_date", "sent"], list(violation_counts), "rule", "broken"
    )
    return rule_counts_df.groupBy("poll_date", "rule").agg(
        F.sum("sent").alias("trip_updates"),
        F.sum("broken").alias("violations"),
        F.count_if(F.col("broken") > 0).alias("polls_affected"),
    )
