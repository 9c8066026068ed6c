"""Route-level delay reports.

Each report pre-aggregates before applying window functions, so large routes do not cause skew: a route is
reduced to one row per date, week or distinct delay.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateline.functions.ratios import percent
from lateline.functions.times import start_of_week
from lateline.operators.hot_groups import (
    compute_band_offsets,
    join_null_safe,
    quantile_position,
)
from lateline.operators.observations import (
    filter_dated_observations,
    filter_with_trip_id,
    aggregate_daily_route_delays,
)


def compute_daily_trend(silver_df: DataFrame) -> DataFrame:
    """Compute each route's daily delay rate, rolling 7-day rate and rate exactly one week earlier."""
    date_window = Window.partitionBy("route_id").orderBy(F.unix_date("poll_date"))
    window_7d = date_window.rangeBetween(-6, 0)
    delay_rate = percent(F.col("delayed_count"), F.col("observations"))
    observations_7d = F.sum("observations").over(window_7d)
    return aggregate_daily_route_delays(silver_df).select(
        "route_id",
        "poll_date",
        "observations",
        delay_rate.alias("delay_rate_pct"),
        observations_7d.alias("observations_7d"),
        percent(F.sum("delayed_count").over(window_7d), observations_7d).alias(
            "delay_rate_7d_pct"
        ),
        F.max(delay_rate)
        .over(date_window.rangeBetween(-7, -7))
        .alias("rate_week_before_pct"),
    )


def detect_daily_anomalies(silver_df: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Return each route's daily mean delay, flagging days more than ``mad_threshold`` MADs above its baseline.

    The baseline is the median of the daily means and the MAD is their median absolute deviation, so both are
    robust to outlier days. A route whose MAD is 0 has no anomalies.
    """
    route_window = Window.partitionBy("route_id")
    deviation = F.col("avg_delay_seconds") - F.col("usual_seconds")
    mad = F.col("spread_seconds")
    return (
        aggregate_daily_route_delays(silver_df)
        .drop("delayed_count")
        .withColumn("usual_seconds", F.median("avg_delay_seconds").over(route_window))
        .withColumn("spread_seconds", F.median(F.abs(deviation)).over(route_window))
        .withColumn("is_anomaly", (mad > 0) & (deviation > mad_threshold * mad))
    )


def compute_weekly_ranks(silver_df: DataFrame, min_observations: int = 10) -> DataFrame:
    """Rank routes by descending mean delay within each week and compute the week-over-week rank change."""
    weekly_df = (
        filter_dated_observations(silver_df)
        .groupBy(start_of_week(F.col("poll_date")).alias("week_start"), "route_id")
        .agg(
            F.count("*").alias("observations"),
            F.avg("delay_seconds").alias("avg_delay_seconds"),
        )
        .filter(F.col("observations") >= min_observations)
    )
    banded_df = weekly_df.withColumn("band", F.floor(-F.col("avg_delay_seconds")))
    joined_df = join_null_safe(
        banded_df,
        compute_band_offsets(banded_df, ["week_start"], F.lit(1)),
        ["week_start", "band"],
    )
    band_window = Window.partitionBy("week_start", "band").orderBy(
        F.desc("avg_delay_seconds")
    )
    rank = (F.col("before_band") + F.rank().over(band_window)).cast("int")
    previous_week_window = (
        Window.partitionBy("route_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        joined_df.select(*weekly_df.columns, rank.alias("delay_rank"))
        .withColumn("previous_rank", F.max("delay_rank").over(previous_week_window))
        .withColumn("places_worse", F.col("previous_rank") - F.col("delay_rank"))
    )


def compute_delay_percentiles(
    silver_df: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute each route's min, max and exact delay percentiles from row counts per distinct delay."""
    counts_df = (
        filter_with_trip_id(silver_df).groupBy("route_id", "delay_seconds").count()
    )
    route_window = Window.partitionBy("route_id")
    delay = F.col("delay_seconds")
    cumulative_df = counts_df.withColumns(
        {
            "reached": F.sum("count").over(route_window.orderBy(delay)),
            "size": F.sum("count").over(route_window),
        }
    )
    positions = {
        p: quantile_position(Fraction(p, 100), F.col("size")) for p in percentiles
    }
    return cumulative_df.groupBy("route_id").agg(
        F.sum("count").alias("observations"),
        F.min(delay).alias("min_seconds"),
        *(
            F.min(F.when(F.col("reached") >= pos, delay)).alias(f"p{p}_seconds")
            for p, pos in positions.items()
        ),
        F.max(delay).alias("max_seconds"),
    )


def rank_worst_stops_per_route(
    silver_df: DataFrame, top_n: int = 3, min_observations: int = 10
) -> DataFrame:
    """Return the ``top_n`` stops by mean delay on each route, along with the route's overall mean.

    Spark also applies the top-N limit before the shuffle, so few rows per route reach the window.
    """
    stop_totals_df = (
        filter_with_trip_id(silver_df)
        .groupBy("route_id", "stop_id")
        .agg(
            F.count("*").alias("observations"), F.sum("delay_seconds").alias("seconds")
        )
    )
    route_avg_df = stop_totals_df.groupBy("route_id").agg(
        (F.sum("seconds") / F.sum("observations")).alias("route_avg_seconds")
    )
    rank_window = Window.partitionBy("route_id").orderBy(
        F.desc("avg_delay_seconds"), "stop_id"
    )
    return (
        stop_totals_df.filter(F.col("observations") >= min_observations)
        .withColumn("avg_delay_seconds", F.col("seconds") / F.col("observations"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(route_avg_df, "route_id")
        .select(
            "route_id",
            "place",
            "stop_id",
            "observations",
            "avg_delay_seconds",
            "route_avg_seconds",
        )
    )
