"""Service quality metrics: punctuality, headway regularity and running times.

All metrics are based on runs, so crossing midnight neither duplicates a call nor splits a trip. A delay of 0 is
handled separately because it is also the default when the feed has no arrival.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateline.functions.delays import DEFAULT_DELAY_RULES
from lateline.functions.ratios import percent
from lateline.functions.times import (
    format_duration,
    seconds_between,
    time_bucket_start,
    start_of_week,
)
from lateline.network.calls import passages, get_calls_by_run
from lateline.operators.hot_groups import compute_exact_quantiles
from lateline.operators.sessions import assign_session_ids
from lateline.sources.scratch import as_scratch_table

MAX_HEADWAY = timedelta(hours=1)
MAX_POLL_GAP = timedelta(minutes=5)

_SEGMENT_KEY = ("route_id", "source", "target")


def compute_punctuality(
    silver: DataFrame, early_seconds: int = 60, late_seconds: int = 300
) -> DataFrame:
    """Count early, on-time, late and zero-delay calls per week and route.

    The on-time percentage excludes zero-delay calls. Unlike in the marts, an early vehicle does not count as
    on time, because passengers can miss it.
    """
    delay = F.nullif("delay_seconds", F.lit(0))
    on_time_count = F.count_if(delay.between(-early_seconds, late_seconds))
    week = start_of_week(F.col("ingested_at").cast("date")).alias("week_start")
    return (
        get_calls_by_run(silver, "route_id")
        .groupBy(week, "route_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(delay < -early_seconds).alias("early_calls"),
            on_time_count.alias("on_time_calls"),
            F.count_if(delay > late_seconds).alias("late_calls"),
            F.count_if(delay.isNull()).alias("zero_delay_calls"),
            percent(on_time_count, F.count(delay)).alias("on_time_pct"),
        )
    )


def find_habitually_late_trips(
    silver: DataFrame, min_runs: int = 3, min_share: float = 0.75
) -> DataFrame:
    """Return the trips that end delayed on most runs, which suggests a timetable problem rather than chance.

    A run's end delay is that of its last call with a non-zero delay, or 0 if there is none.
    """
    end_delay = F.col("end_delay")
    last_delay = F.max_by(
        "delay_seconds", F.when(F.col("delay_seconds") != 0, F.col("stop_sequence"))
    )
    runs = (
        get_calls_by_run(silver)
        .groupBy("trip_id", "run")
        .agg(F.coalesce(last_delay, F.lit(0)).alias("end_delay"))
    )
    trips = runs.groupBy("trip_id").agg(
        F.count("*").alias("runs"),
        F.count_if(DEFAULT_DELAY_RULES.is_delayed(end_delay)).alias("late_runs"),
        F.min(end_delay).alias("min_end_delay_seconds"),
        F.avg(end_delay).alias("avg_end_delay_seconds"),
    )
    return trips.filter(
        (F.col("runs") >= min_runs) & (F.col("late_runs") >= min_share * F.col("runs"))
    )


def compute_running_time_shortfalls(
    silver: DataFrame, hours_per_period: int = 3, min_passages: int = 5
) -> DataFrame:
    """Compute the shortfall in scheduled running time, in seconds, per segment and period of the UTC day.

    Adding the median gain to the timetable would cover half of the vehicles, and the 85th percentile most of
    them. A negative value is slack that could be removed. Passages with a delay of 0 at either end would
    produce spurious gains, so they are counted but excluded from the percentiles.
    """
    keys = ["from_stop_id", "to_stop_id", "period_start_hour"]
    hour = F.hour("ingested_at")
    delay = F.col("delay_seconds")
    gain = F.col("gain")
    valid_gain = F.when((delay != 0) & (delay + gain != 0), gain)
    gains = passages(get_calls_by_run(silver), "run").select(
        "source", "target", hour - hour % hours_per_period, valid_gain
    )
    counts = as_scratch_table(
        gains.toDF(*keys, "value").groupBy(*keys, "value").count()
    )
    quantiles = {
        "p50_gain_seconds": Fraction(50, 100),
        "p85_gain_seconds": Fraction(85, 100),
    }
    periods = compute_exact_quantiles(counts.dropna(), keys, quantiles, band_width=3600)
    periods = periods.withColumnRenamed("group_size", "passages").filter(
        F.col("passages") >= min_passages
    )
    zero_delay_counts = counts.filter(F.col("value").isNull()).select(
        *keys, F.col("count").alias("zero_delay_passages")
    )
    return periods.join(zero_delay_counts, keys, "left").fillna(
        0, "zero_delay_passages"
    )


def compute_headway_regularity(
    silver: DataFrame,
    max_headway: timedelta = MAX_HEADWAY,
    bunched_seconds: int = 120,
    max_poll_gap: timedelta = MAX_POLL_GAP,
) -> DataFrame:
    """Compute each route's headway regularity and the excess wait time caused by uneven headways.

    A passenger arriving at random is more likely to hit a long gap than a short one, so the mean wait exceeds
    half the mean headway. Two kinds of gaps are counted but excluded from the statistics: ``service_breaks`` last
    ``max_headway`` or more, and ``unobserved_gaps`` overlap a polling outage or the end of the data. A vehicle is
    assumed to pass a stop when the feed stops listing it, which cannot be inferred if the feed itself has stopped.
    """
    grouped_passages = passages(get_calls_by_run(silver, "route_id"), "run").groupBy(
        *_SEGMENT_KEY, "ingested_at"
    )
    departures = as_scratch_table(
        _with_polling_session(
            grouped_passages.agg(F.count("*").alias("vehicles")), silver, max_poll_gap
        )
    )
    all_gaps = (
        departures.groupBy(*_SEGMENT_KEY)
        .agg((F.sum("vehicles") - 1).alias("gaps"))
        .select("route_id", "gaps")
    )
    combined = _count_short_headways(departures, max_headway)
    for df in (all_gaps, silver.select("route_id").distinct()):
        combined = combined.unionByName(df, allowMissingColumns=True)

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    seconds = F.col("seconds")
    short_gaps = F.col("short_gaps")
    headways = F.when(F.col("is_observed"), short_gaps)
    avg_headway = F.try_divide(sum_or_zero(seconds * headways), sum_or_zero(headways))
    avg_wait = F.try_divide(
        sum_or_zero(seconds * seconds * headways), 2 * sum_or_zero(seconds * headways)
    )
    return combined.groupBy("route_id").agg(
        sum_or_zero(headways).alias("headways"),
        (sum_or_zero(F.col("gaps")) - sum_or_zero(short_gaps)).alias("service_breaks"),
        (sum_or_zero(short_gaps) - sum_or_zero(headways)).alias("unobserved_gaps"),
        avg_headway.alias("avg_headway_seconds"),
        percent(
            sum_or_zero(F.when(seconds < bunched_seconds, headways)),
            sum_or_zero(headways),
        ).alias("bunched_pct"),
        avg_wait.alias("avg_wait_seconds"),
        (avg_wait - avg_headway / 2).alias("excess_wait_seconds"),
    )


def _with_polling_session(
    departures: DataFrame, silver: DataFrame, max_poll_gap: timedelta
) -> DataFrame:
    """Add the polling session ID as ``stretch``, null at a session's last poll. Sessions are assigned per time slot."""
    poll_time = F.col("ingested_at")
    slots = silver.withColumn(
        "slot", time_bucket_start(poll_time, max_poll_gap)
    ).groupBy(F.lit("feed").alias("feed"), "slot")
    slots = assign_session_ids(
        slots.agg(
            F.min(poll_time).alias("first_seen"), F.max(poll_time).alias("last_seen")
        ),
        "feed",
        max_poll_gap,
    )
    last_poll = (
        F.max("last_seen").over(Window.partitionBy("session")).alias("last_poll")
    )
    bucketed = departures.withColumn("slot", time_bucket_start(poll_time, max_poll_gap))
    bucketed = bucketed.join(
        as_scratch_table(slots.select("slot", "session", last_poll)), "slot"
    )
    return bucketed.select(
        *departures.columns,
        F.when(poll_time < F.col("last_poll"), F.col("session")).alias("stretch")
    )


def _count_short_headways(departures: DataFrame, max_headway: timedelta) -> DataFrame:
    """Return each route's same-segment headways under ``max_headway``, as ``seconds`` with a ``short_gaps`` count.

    Departures are compared within sliding windows of twice ``max_headway``, which spreads a busy segment across
    tasks.
    """
    poll_time = F.col("ingested_at")
    session = F.col("stretch")
    windowed = departures.withColumn(
        "span",
        F.window(
            poll_time, format_duration(2 * max_headway), format_duration(max_headway)
        )["start"],
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEY, "span").orderBy(poll_time)
    prev_time = F.lag(poll_time).over(segment_window)
    prev_session = F.lag(session).over(segment_window)
    gap_cols = {
        "seconds": seconds_between(prev_time, poll_time),
        "same": prev_session == session,
    }
    gaps = windowed.withColumns(gap_cols).filter(
        poll_time >= F.col("span") + F.lit(max_headway)
    )
    # When several vehicles share a timestamp, all but one have a headway of zero.
    first_gap = ("seconds", F.lit(1).cast("bigint"), "same")
    zero_gaps = (F.lit(0).cast("bigint"), F.col("vehicles") - 1)
    stacked = F.stack(F.lit(2), *first_gap, *zero_gaps, session.isNotNull()).alias(
        "seconds", "short_gaps", "is_observed"
    )
    return gaps.select("route_id", stacked).filter(
        F.col("seconds") < max_headway.total_seconds()
    )
