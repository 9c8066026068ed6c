"""Route-level statistics: hour-adjusted delays and delay correlations between routes that share stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.functions.ratios import clamp
from lateline.functions.times import start_of_hour
from lateline.operators.hot_groups import SALT_COLUMN, HotKeys, make_group_splitter
from lateline.operators.observations import filter_dated_observations
from lateline.sources.scratch import as_scratch_table, materialize

_ROUTES_PER_TASK = 128
_JOINED_ROWS_PER_TASK = 500_000
_MIN_SHARED_HOURS = 3
_CHECKPOINT_INTERVAL = 3


def compute_hour_adjusted_delays(silver: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each route's mean delay, both raw and adjusted for the effect of each clock hour.

    Route and hour effects are fitted alternately, each as the mean residual of the other. Silver is scanned
    once and aggregated to a count and sum per route and hour, which is all the fit needs.
    """
    by_route_hour = filter_dated_observations(silver).groupBy(
        "route_id", start_of_hour(F.col("ingested_at")).alias("hour_start")
    )
    totals = by_route_hour.agg(
        F.count("*").alias("observations"), F.sum("delay_seconds").alias("seconds")
    )
    hourly_totals = as_scratch_table(totals)

    def fit_effects(group_col: str, other_effects: DataFrame) -> DataFrame:
        mean_residual = F.sum(
            F.col("seconds") - F.col("observations") * F.col("effect")
        ) / F.sum("observations")
        return (
            hourly_totals.join(other_effects, other_effects.columns[0])
            .groupBy(group_col)
            .agg(mean_residual.alias("effect"))
        )

    routes = hourly_totals.groupBy("route_id").agg(
        F.sum("observations").alias("observations"),
        (F.sum("seconds") / F.sum("observations")).alias("avg_delay_seconds"),
    )
    # Hour effects start at 0, so the first iteration's route effects are the unadjusted means.
    route_effects = routes.select(
        "route_id", F.col("avg_delay_seconds").alias("effect")
    )
    for iteration in range(1, iterations):
        route_effects = fit_effects(
            "route_id", fit_effects("hour_start", route_effects)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            route_effects = materialize(route_effects)
    return routes.join(route_effects.toDF("route_id", "adjusted_seconds"), "route_id")


def compute_neighbour_correlations(silver: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of hourly mean delays for each pair of routes that share a stop.

    The correlation is null with fewer than three shared hours, or if either series is constant over them.
    Series are joined only for these pairs, never for all routes that operate in the same hour.
    """
    observations = filter_dated_observations(silver).filter(
        (F.col("route_id") != "") & (F.col("stop_id") != "")
    )
    hourly = observations.withColumn("hour_start", start_of_hour(F.col("ingested_at")))
    stop_keys = ["route_id", "stop_id"]
    hour_keys = ["route_id", "hour_start"]
    grouped = hourly.groupingSets(
        [stop_keys, hour_keys], "route_id", "stop_id", "hour_start"
    )
    means = as_scratch_table(grouped.agg(F.avg("delay_seconds").alias("mean")))
    route_stops = means.select(*stop_keys).dropna()
    series = means.select(*hour_keys, "mean").dropna()

    pairs = materialize(
        _meetings(route_stops)
        .groupBy("route_a", "route_b")
        .agg(F.count("*").alias("shared_stops"))
    )
    with_series_a = _join_hourly_series(
        pairs, series.toDF("route_a", "hour_start", "a")
    )
    joined = with_series_a.join(
        series.toDF("route_b", "hour_start", "b"), ["route_b", "hour_start"], "left"
    )
    a = F.when(F.col("b").isNotNull(), F.col("a"))
    b = F.col("b")
    is_defined = (
        (F.count(b) >= _MIN_SHARED_HOURS)
        & (F.min(a) < F.max(a))
        & (F.min(b) < F.max(b))
    )
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return joined.groupBy(*pairs.columns).agg(
        F.count(b).alias("shared_hours"),
        F.when(is_defined, clamp(pearson, -1.0, 1.0)).alias("correlation"),
    )


def _meetings(route_stops: DataFrame) -> DataFrame:
    """Return one ``route_a, route_b`` row per shared stop. The result needs every pair, so none can be pruned.

    To limit skew in the self-join, a hub's routes are hashed into blocks, and each pair of blocks is joined
    once under its own join key.
    """
    block = F.col("block")
    last_block = F.col("parts") - 1
    blocks = make_group_splitter(route_stops, ["stop_id"], _ROUTES_PER_TASK)(
        route_stops
    )
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("route_id"), F.col("parts")))
    join_keys = ["stop_id", "low", "high"]
    left = blocks.select(
        "stop_id", block, F.explode(F.sequence(block, last_block)), "route_id"
    ).toDF(*join_keys, "one")
    right = blocks.select(
        "stop_id", F.explode(F.sequence(F.lit(0), block)), block, "route_id"
    ).toDF(*join_keys, "other")
    row_estimates = (
        route_stops.groupBy("stop_id")
        .count()
        .select(F.col("count") * F.col("count") / 2)
    )
    pairs = _fan_out_join(left, right, join_keys, row_estimates).filter(
        "low < high OR one < other"
    )
    return pairs.select(
        F.least("one", "other").alias("route_a"),
        F.greatest("one", "other").alias("route_b"),
    )


def _join_hourly_series(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Join each pair to the hourly series of ``route_a``, salting hot keys to spread them across tasks."""
    pair_counts, hour_counts = (df.groupBy("route_a").count() for df in (pairs, series))
    row_estimates = pair_counts.join(hour_counts, "route_a").select(
        pair_counts["count"] * hour_counts["count"]
    )
    hot_keys = HotKeys(pairs, ["route_a"], _ROUTES_PER_TASK)
    return _fan_out_join(
        hot_keys.spread(pairs),
        hot_keys.repeat(series),
        ["route_a", SALT_COLUMN],
        row_estimates,
    ).drop(SALT_COLUMN)


def _fan_out_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], row_estimates: DataFrame
) -> DataFrame:
    """Join with a partition count based on the sum of ``row_estimates``. AQE would size it by the small input."""
    num_partitions = (
        1 + int(row_estimates.groupBy().sum().first()[0] or 0) // _JOINED_ROWS_PER_TASK
    )
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
