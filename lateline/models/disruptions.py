"""Detect disruptions: anomalous delays that are connected in space and time, across routes.

1. Fit a baseline delay for each stop call from its route, hour of day and stop, and each route's dispersion.
   Both use medians, so disruptions in the data do not distort the baseline.
2. Keep the calls far above the baseline. An isolated anomaly within a trip is treated as a feed error.
3. Flag the time slots in which most of a stop's calls are anomalous; a busy stop always has a few anomalies.
   Flagged slots that are close in time form a *session*.
4. Link two sessions when a delayed vehicle travels from one to the other. Each connected component is one
   event, and events that span several routes, trips and stops are disruptions.
5. The likely origin is the stop where vehicles gained the most excess delay, excluding delay carried from upstream.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateline.functions.ratios import percent
from lateline.functions.times import time_bucket_start
from lateline.models.offsets import Level, OffsetModel
from lateline.network.calls import trip_window, get_stop_calls
from lateline.operators.graphs import connected_components
from lateline.operators.observations import CALL_KEY
from lateline.operators.sessions import assign_session_ids
from lateline.sources.scratch import as_scratch_table, materialize

BASELINE_DELAYS = "normal_delays"

_ROUTE_LEVEL = Level(("route_id",), prior=10)
_LEVELS = (
    _ROUTE_LEVEL,
    Level(("hour_of_day",), prior=100),
    Level(("route_id", "stop_id"), prior=5),
)

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


@dataclass(frozen=True)
class DisruptionRules:
    """Detection thresholds. An anomalous call exceeds the baseline by both ``sigmas`` times its route's sigma and
    ``min_excess_seconds``.

    A stop's calls are bucketed into time slots of half the ``gap``. A pause longer than ``gap`` ends a session.
    """

    sigmas: float = 2.0
    min_excess_seconds: float = 120
    gap: timedelta = timedelta(minutes=30)
    min_routes: int = 2
    min_trips: int = 3
    min_stops: int = 3


def find_disruptions(
    silver: DataFrame, model_path: str, rules: DisruptionRules | None = None
) -> DataFrame:
    """Return one row per disruption, by descending ``lost_seconds``. Baseline models are saved under ``model_path``.

    ``lost_seconds`` is the total excess delay gained by the affected vehicles, and ``origin_share_pct`` is the
    percentage gained at the origin stop. A low share means that the cause was spread out.
    """
    rules = rules or DisruptionRules()
    calls_df = as_scratch_table(_get_reported_calls(silver, rules.gap / 2))
    anomalies_df = materialize(
        _find_anomalous_calls(_with_excess_delay(calls_df, model_path), rules)
    )
    linked_df = materialize(_link_anomaly_sessions(anomalies_df, calls_df, rules.gap))
    events_df = connected_components(linked_df.select("source", "target")).toDF(
        "source", "event"
    )
    is_widespread = (
        (F.col("routes") >= rules.min_routes)
        & (F.col("trips") >= rules.min_trips)
        & (F.col("stops") >= rules.min_stops)
    )
    summary_df = _summarize_disruptions(
        materialize(linked_df.join(events_df, "source"))
    )
    return summary_df.filter(is_widespread).orderBy(
        F.desc("lost_seconds"), "disruption_id"
    )


def _get_reported_calls(silver: DataFrame, slot_width: timedelta) -> DataFrame:
    # A delay of 0 usually means a missing arrival, and an empty route ID would count as an extra route.
    calls_df = get_stop_calls(
        silver.filter((F.col("delay_seconds") != 0) & (F.col("route_id") != "")),
        "route_id",
    )
    ingested_at = F.col("ingested_at")
    return calls_df.withColumns(
        {
            "hour_of_day": F.hour(ingested_at),
            "slot": time_bucket_start(ingested_at, slot_width),
        }
    )


def _with_excess_delay(calls_df: DataFrame, model_path: str) -> DataFrame:
    """Add each call's ``excess`` over the baseline delay and its route's robust standard deviation, ``sigma``.

    Fitting scans the calls once to build a histogram whose size scales with the network, not the date range.
    """
    histogram_df = as_scratch_table(
        calls_df.groupBy("route_id", "stop_id", "hour_of_day", "delay_seconds").count()
    )
    delay = F.col("delay_seconds")
    sample_size = F.sum("count")
    baseline_model = OffsetModel.fit(
        histogram_df,
        delay,
        _LEVELS,
        _histogram_median,
        sample_size,
        f"{model_path}/delay",
    )

    def with_excess(df: DataFrame) -> DataFrame:
        return baseline_model.score(df).withColumn("excess", delay - F.col("estimate"))

    residuals_df = with_excess(histogram_df)
    mad_model = OffsetModel.fit(
        residuals_df,
        F.abs("excess"),
        [_ROUTE_LEVEL],
        _histogram_median,
        sample_size,
        f"{model_path}/scatter",
    )
    return mad_model.score(with_excess(calls_df)).withColumn(
        "sigma", F.col("estimate") * _MAD_TO_SIGMA
    )


def _histogram_median(seconds: Column) -> Column:
    """Compute the exact median of values rounded to whole seconds. Their low cardinality bounds memory per group."""
    return F.percentile(F.rint(seconds), 0.5, F.col("count"))


def _find_anomalous_calls(calls_df: DataFrame, rules: DisruptionRules) -> DataFrame:
    """Return anomalous calls adjacent to another anomaly, with the excess ``picked_up`` since the previous call."""
    excess = F.col("excess")
    is_anomalous = F.col("is_abnormal")
    window = trip_window()
    threshold = F.greatest(
        rules.sigmas * F.col("sigma"), F.lit(rules.min_excess_seconds)
    )
    previous_excess = F.greatest(F.lag(excess).over(window), F.lit(0.0))
    flagged_df = calls_df.withColumn("is_abnormal", excess > threshold).withColumns(
        {
            "is_confirmed": is_anomalous
            & (F.lag(is_anomalous).over(window) | F.lead(is_anomalous).over(window)),
            "picked_up": F.greatest(excess - previous_excess, F.lit(0.0)),
        }
    )
    confirmed_df = flagged_df.filter("is_confirmed")
    return confirmed_df.select(
        *CALL_KEY, "route_id", "stop_id", "ingested_at", "slot", "excess", "picked_up"
    )


def _link_anomaly_sessions(
    anomalies_df: DataFrame, calls_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return sessionized calls as edges from their session (``source``) to the vehicle's next one (``target``)."""
    join_keys = ["stop_id", "slot"]
    ingested_at = F.col("ingested_at")
    window = trip_window()
    anomaly_counts_df = anomalies_df.groupBy(*join_keys).agg(
        F.count("*").alias("hits"),
        F.min(ingested_at).alias("first_seen"),
        F.max(ingested_at).alias("last_seen"),
    )
    flagged_slots_df = anomaly_counts_df.join(
        calls_df.groupBy(*join_keys).count(), join_keys
    ).filter(2 * F.col("hits") > F.col("count"))
    session_key = F.concat_ws(":", "session", "stop_id").alias("source")
    sessionized_df = anomalies_df.join(
        assign_session_ids(flagged_slots_df, "stop_id", gap).select(
            *join_keys, session_key
        ),
        join_keys,
    )
    is_next_within_gap = F.abs(F.lead(ingested_at).over(window) - ingested_at) <= F.lit(
        gap
    )
    return sessionized_df.withColumn(
        "target",
        F.when(is_next_within_gap, F.lead("source").over(window)).otherwise(
            F.col("source")
        ),
    )


def _summarize_disruptions(calls_df: DataFrame) -> DataFrame:
    stop_delays_df = calls_df.groupBy("event", "stop_id").agg(
        F.sum(F.round("picked_up").cast("bigint")).alias("lost"),
        F.min("ingested_at").alias("hit_at"),
    )
    origin = F.min(F.struct(-F.col("lost"), "hit_at", "stop_id", "lost"))
    origins_df = stop_delays_df.groupBy("event").agg(
        origin.alias("origin"),
        F.count("*").alias("stops"),
        F.sum("lost").alias("lost_seconds"),
    )
    event_stats_df = calls_df.groupBy("event").agg(
        F.min("ingested_at").alias("started_at"),
        F.max("ingested_at").alias("ended_at"),
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct("trip_id").alias("trips"),
        F.count("*").alias("calls"),
        F.round(F.max("excess")).cast("bigint").alias("peak_excess_seconds"),
    )
    return event_stats_df.join(origins_df, "event").select(
        F.concat_ws(" ", F.col("origin.hit_at").cast("string"), "origin.stop_id").alias(
            "disruption_id"
        ),
        "started_at",
        "ended_at",
        "routes",
        "stops",
        "trips",
        "calls",
        "lost_seconds",
        "peak_excess_seconds",
        F.col("origin.stop_id").alias("origin_stop_id"),
        percent(F.col("origin.lost"), F.col("lost_seconds")).alias("origin_share_pct"),
    )
