"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.functions.delays import is_severe
from lateline.functions.times import start_of_week
from lateline.operators.observations import (
    filter_dated_observations,
    filter_with_trip_id,
)

_SKETCH_ID_COLUMNS = {"trips": "trip_id", "routes": "route_id", "stops": "stop_id"}

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_PERCENTILE_ACCURACY = 500


def build_daily_id_sketches(silver: DataFrame) -> DataFrame:
    """Compute each date's exact row count and HLL sketches (at most 16 KB each) of its trip, route and stop ids."""
    # Hash the ids first, because the sketch would otherwise ignore empty strings.
    sketches = [
        F.hll_sketch_agg(F.xxhash64(col), _REGISTER_BITS).alias(name)
        for name, col in _SKETCH_ID_COLUMNS.items()
    ]
    return (
        filter_dated_observations(silver)
        .groupBy("poll_date")
        .agg(F.count("*").alias("observations"), *sketches)
    )


def one_sketch_per_day(daily_sketches: DataFrame) -> DataFrame:
    """Merge the sketches from separate incremental loads into one row per date."""
    merged_sketches = [F.hll_union_agg(name).alias(name) for name in _SKETCH_ID_COLUMNS]
    return daily_sketches.groupBy("poll_date").agg(
        F.sum("observations").alias("observations"), *merged_sketches
    )


def distinct_ids_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips, routes and stops per day, per week and overall, using only the daily sketches."""
    poll_date = F.col("poll_date")
    periods = {
        "day": poll_date,
        "week": start_of_week(poll_date),
        "all": F.lit(None).cast("date"),
    }
    period_rows = [
        F.struct(F.lit(name).alias("period_type"), start.alias("period"))
        for name, start in periods.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*period_rows)))
        .groupBy("period_type", "period")
        .agg(
            F.coalesce("period", F.min(poll_date)).alias("period_start"),
            F.sum("observations").alias("observations"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _SKETCH_ID_COLUMNS
            ),
        )
        .drop("period")
    )


def estimate_stop_percentiles(
    silver: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate delay percentiles per stop. Each estimate is an observed delay with a rank error of at most 0.2%."""
    estimates = F.percentile_approx(
        "delay_seconds", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        filter_with_trip_id(silver)
        .groupBy("stop_id")
        .agg(
            F.count("*").alias("observations"),
            *(
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_severe_hotspots(silver: DataFrame, share: float = 0.002) -> DataFrame:
    """Find every stop with at least ``share`` of all severe delays. Stops below ``share / 2`` are never returned.

    A frequent-items sketch that tracks ``20 / share`` stops has an error below ``share / 5``, so a
    threshold of ``0.75 * share`` separates the two cases.
    """
    threshold = 0.75 * share
    top_k = F.call_function(
        "approx_top_k",
        F.col("stop_id"),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(20 / share)),
    )
    sketch = (
        filter_with_trip_id(silver)
        .filter(is_severe())
        .agg(top_k.alias("top"), F.count("*").alias("total_severe"))
    )
    stops = sketch.select(
        F.inline("top").alias("stop_id", "estimated_count"), "total_severe"
    )
    return stops.filter(F.col("estimated_count") >= threshold * F.col("total_severe"))
