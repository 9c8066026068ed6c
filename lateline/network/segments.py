"""Graph analysis of the stop network: segment delays, congestion zones, centrality and downstream reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.functions.delays import DEFAULT_DELAY_RULES
from lateline.network.calls import passages, build_ride_edges, get_stop_calls
from lateline.operators.graphs import (
    connected_components,
    find_nearest_origins,
    page_rank,
)
from lateline.operators.hot_groups import with_group_totals
from lateline.sources.scratch import as_scratch_table, materialize

# Longer rides are shortcut edges: they preserve distances but let the search cover a long route in a few iterations.
_RIDE_LENGTHS = (1, 3, 9, 27, 81)


def compute_segment_delay_gains(silver: DataFrame) -> DataFrame:
    """Aggregate the delay gained between each pair of consecutive stops. A negative gain is recovered time."""
    stop_passages = passages(get_stop_calls(silver))
    return stop_passages.groupBy(
        F.col("source").alias("from_stop_id"), F.col("target").alias("to_stop_id")
    ).agg(
        F.count("*").alias("passages"),
        F.avg("gain").alias("avg_gain_seconds"),
        F.max("gain").alias("max_gain_seconds"),
        F.sum(F.greatest("gain", F.lit(0))).alias("lost_seconds"),
    )


def find_congestion_zones(
    silver: DataFrame, min_passages: int = 3, min_gain_seconds: int = 30
) -> DataFrame:
    """Group stops into zones, the connected components of slow segments. A zone's ID is its minimum stop ID."""
    segments = (
        passages(get_stop_calls(silver))
        .groupBy("source", "target")
        .agg(F.count("*").alias("passages"), F.sum("gain").alias("gain"))
    )
    is_slow = (F.col("passages") >= min_passages) & (
        F.col("gain") >= min_gain_seconds * F.col("passages")
    )
    slow_segments = materialize(segments.filter(is_slow))
    gains = slow_segments.groupBy(F.col("source").alias("node")).agg(
        F.sum("gain").alias("gain")
    )
    stops = materialize(connected_components(slow_segments).join(gains, "node", "left"))
    zone_aggs = {
        "zone_id": (F.min, F.col("node")),
        "zone_stops": (F.sum, F.lit(1)),
        "zone_gain_seconds": (F.sum, F.col("gain")),
    }
    return with_group_totals(stops, ["component"], "node", **zone_aggs).select(
        F.col("node").alias("stop_id"), *zone_aggs
    )


def compute_delay_centrality(silver: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each stop's PageRank in the graph of passages that began late, with edges weighted by passage count."""
    delayed_passages = passages(get_stop_calls(silver)).filter(
        DEFAULT_DELAY_RULES.is_delayed(F.col("delay_seconds"))
    )
    edges = delayed_passages.groupBy("source", "target").agg(
        F.count("*").alias("weight")
    )
    return page_rank(edges, iterations).toDF("stop_id", "delayed_passages_in", "score")


def find_downstream_stops(
    silver: DataFrame, worst: int = 100, min_calls: int = 10
) -> DataFrame:
    """Return every stop reachable from the ``worst`` most delayed stops, with its nearest origin and hop count."""
    calls = as_scratch_table(get_stop_calls(silver).drop("ingested_at"))
    stops = calls.groupBy(F.col("stop_id").alias("node")).agg(
        F.count("*").alias("calls"), F.avg("delay_seconds").alias("avg_delay_seconds")
    )
    origins = (
        stops.filter(F.col("calls") >= min_calls)
        .orderBy(F.desc("avg_delay_seconds"), "node")
        .limit(worst)
    )
    reachable = find_nearest_origins(
        build_ride_edges(calls, _RIDE_LENGTHS), origins
    ).join(stops.drop("calls"), "node")
    return reachable.withColumnsRenamed(
        {"node": "stop_id", "origin": "source_stop_id", "distance": "hops"}
    )
