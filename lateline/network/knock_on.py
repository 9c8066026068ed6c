"""Measure knock-on delays at a stop shortly after a severely delayed vehicle has called there."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lateline.functions.delays import DEFAULT_DELAY_RULES
from lateline.functions.times import epoch_micros, duration_micros
from lateline.network.calls import get_stop_calls

EXPOSURE_WINDOW = timedelta(minutes=15)


def compute_knock_on_by_stop(
    silver: DataFrame, exposure_window: timedelta = EXPOSURE_WINDOW
) -> DataFrame:
    """Count each stop's calls exposed to a severe delay, and compare the mean delay of exposed and other calls."""
    delay = F.col("delay_seconds")
    is_exposed = F.col("is_exposed")
    return (
        with_exposure(get_stop_calls(silver), exposure_window)
        .groupBy("stop_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(delay > DEFAULT_DELAY_RULES.severe_above).alias("severe_calls"),
            F.count_if(is_exposed).alias("exposed_calls"),
            F.avg(F.when(is_exposed, delay)).alias("exposed_avg_seconds"),
            F.avg(F.when(~is_exposed, delay)).alias("other_avg_seconds"),
        )
    )


def with_exposure(calls: DataFrame, exposure_window: timedelta) -> DataFrame:
    """Add ``is_exposed``: another trip was severely late at the stop strictly earlier, within ``exposure_window``.

    Two running aggregates avoid a self-join. Calls are bucketed into time slots of length ``exposure_window``,
    which also spreads a busy stop across tasks. Each severe call emits a marker row at the inclusive end of its
    window, which falls in the next slot. A call is exposed if its slot contains another trip's severe call
    before it, or another trip's marker at or after it.
    """
    window_micros = duration_micros(exposure_window)
    is_severe = F.col("delay_seconds") > DEFAULT_DELAY_RULES.severe_above
    is_marker = F.col("is_marker")
    events = (
        calls.withColumn(
            "is_marker",
            F.explode(
                F.when(is_severe, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn(
            "at",
            epoch_micros(F.col("ingested_at"))
            + F.when(is_marker, window_micros).otherwise(0),
        )
        .withColumn("slot", F.col("at") - F.pmod("at", F.lit(window_micros)))
    )
    slot_window = Window.partitionBy("stop_id", "slot")
    lookback = slot_window.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    lookahead = slot_window.orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_exposed = _has_other_trip(is_severe & ~is_marker, lookback) | _has_other_trip(
        is_marker, lookahead
    )
    return (
        events.withColumn("is_exposed", is_exposed)
        .filter(~is_marker)
        .select(*calls.columns, "is_exposed")
    )


def _has_other_trip(condition: Column, window: WindowSpec) -> Column:
    """Check if another trip in the window meets ``condition`` by comparing the min and max trip IDs to the row's."""
    current_trip = F.col("trip_id")
    matching_trip = F.when(condition, F.col("trip_id"))
    return F.coalesce(
        (F.min(matching_trip).over(window) != current_trip)
        | (F.max(matching_trip).over(window) != current_trip),
        F.lit(False),
    )
