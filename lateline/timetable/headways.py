"""Headway adherence: actual versus scheduled vehicle spacing. On frequent routes this matters more than punctuality."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateline.functions.ratios import percent
from lateline.functions.times import seconds_between
from lateline.timetable.stop_times import trip_stop_window


def compute_headway_adherence(
    stop_times: DataFrame, max_headway: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compare actual and scheduled headways per route, given the output of ``compute_actual_arrivals``.

    A headway is the gap between consecutive scheduled trips with the same route, stop, next stop and service date.
    Scheduled gaps of zero, or of ``max_headway`` or more, count only towards ``other_gaps``. A headway is
    ``measured`` if both actual arrivals are known. It is then ``bunched`` below 50% of the scheduled headway
    (including overtaking), ``gapped`` above 150%, and otherwise adherent (reported in ``kept_pct``).
    """
    with_next_stop = stop_times.withColumn(
        "next_stop_id", F.lead("stop_id").over(trip_stop_window())
    )
    # Each window partition has one row per scheduled trip on a route, segment and day, regardless of polling frequency.
    segment_window = Window.partitionBy(
        "route_id", "stop_id", "next_stop_id", "service_date"
    )
    arrival_window = segment_window.orderBy(
        "scheduled_arrival", "trip_id", "stop_sequence"
    )
    has_stop_ids = (F.col("stop_id") != "") & (F.col("next_stop_id") != "")
    gaps = with_next_stop.withColumns(
        {
            name: F.when(
                has_stop_ids,
                seconds_between(F.lag(time_col).over(arrival_window), F.col(time_col)),
            )
            for name, time_col in (
                ("planned", "scheduled_arrival"),
                ("actual", "actual_arrival"),
            )
        }
    )

    planned = F.col("planned")
    actual = F.col("actual")
    is_headway = (planned > 0) & (planned < max_headway.total_seconds())
    is_measured = is_headway & actual.isNotNull()
    route_stats = gaps.groupBy("route_id").agg(
        F.count_if(is_headway).alias("headways"),
        F.count_if(~is_headway).alias("other_gaps"),
        F.count_if(is_measured).alias("measured"),
        F.count_if(is_measured & (2 * actual < planned)).alias("bunched"),
        F.count_if(is_measured & (2 * actual > 3 * planned)).alias("gapped"),
        F.avg(F.when(is_measured, planned)).alias("avg_planned_seconds"),
        F.avg(F.when(is_measured, F.abs(actual - planned))).alias(
            "avg_deviation_seconds"
        ),
    )
    adherent_count = F.col("measured") - F.col("bunched") - F.col("gapped")
    return route_stats.withColumn(
        "kept_pct", percent(adherent_count, F.col("measured"))
    )
