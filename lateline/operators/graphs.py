"""Graph algorithms implemented as joins and aggregations over a ``source, target`` edge table.

Adjacency lists are never collected: messages to a node are partially aggregated before the shuffle, and
joins are salted for high-degree nodes. Each loop checkpoints its state to the shared directory, which
truncates the query plan and allows recovery from the last step if an executor is lost.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.operators.hot_groups import SALT_COLUMN, HotKeys
from lateline.session import with_settings
from lateline.sources.scratch import (
    as_scratch_table,
    materialize,
    materialize_with_metrics,
)

_CONTRACTION_RADIUS = 3
_HOPS_PER_CHECKPOINT = 5
_LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node, ignoring edge direction. The component id is an arbitrary member.

    Uses randomized contraction (based on Bögeholz, Brand and Todor, 2020): each node is labelled with the
    lowest-hash node within a few hops, and the labels become the nodes of a smaller graph. Each iteration
    removes most of the nodes, so even a long chain converges in a logarithmic number of iterations.
    """
    label_history = []
    while not label_history or not edges.isEmpty():
        links = edges.select(
            F.stack(F.lit(2), "source", "target", "target", "source").alias(
                "node", "neighbour"
            )
        )
        hot_keys = HotKeys(links, ["node"], _LINKS_PER_TASK)
        labels = as_scratch_table(
            _label_by_min_hash(links, hot_keys, seed=len(label_history))
        )
        label_history.append(labels)
        edges = as_scratch_table(_contract_edges(edges, hot_keys, labels))
    return reduce(_relabel_components, reversed(label_history))


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run a fixed number of PageRank iterations over edges with a ``weight``. Return ``node, weight_in, score``.

    Scores are initialized uniformly and always sum to 1: rank mass lost to damping or to dangling nodes
    (those without outgoing edges) is redistributed evenly across all nodes.
    """
    edges, edge_count = materialize_with_metrics(edges, F.count("*"))
    nodes, node_count = materialize_with_metrics(
        _compute_node_weights(edges), F.count("*")
    )
    scores = nodes.select("node", F.lit(1 / max(1, node_count)).alias("score"))
    outgoing = edges.withColumnRenamed("source", "node")
    hot_keys = HotKeys(outgoing, ["node"], _LINKS_PER_TASK)
    transitions = hot_keys.join(outgoing, nodes).select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    # Zero-weight self-loops keep nodes without incoming edges in every iteration's result.
    links = hot_keys.spread(transitions.union(nodes.select("node", "node", F.lit(0.0))))
    links = _checkpoint_by_node(
        links, tasks=1 + (edge_count + node_count) // _LINKS_PER_TASK
    )

    for _ in range(iterations if node_count else 0):
        by_target = links.join(hot_keys.repeat(scores), ["node", SALT_COLUMN]).groupBy(
            F.col("target").alias("node")
        )
        contributions = by_target.agg(
            F.sum(F.col("score") * F.col("share")).alias("score")
        )
        contributions, propagated_mass = materialize_with_metrics(
            contributions, F.sum("score")
        )
        scores = contributions.withColumn(
            "score", F.col("score") + (1 - propagated_mass) / node_count
        )
    return nodes.join(scores, "node").select("node", "weight_in", "score")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node, origin, distance`` for every node reachable from the ``node`` column of ``origins``.

    Edges must have a positive integer ``length``. ``origin`` is the nearest origin, with ties broken by the
    smallest id. The search (Bellman-Ford) extends only the paths that just improved, checkpoints every few
    hops, and runs until convergence with no hop limit.
    """
    # Zero-length self-loops carry existing paths forward while longer ones are extended.
    edge_and_self_loop = F.stack(
        F.lit(2), "source", "target", "length", "target", "target", F.lit(0)
    )
    links = edges.select(edge_and_self_loop.alias("node", "target", "length")).groupBy(
        "node", "target"
    )
    links = as_scratch_table(links.agg(F.min("length").alias("length")))
    hot_keys = HotKeys(links, ["node"], _LINKS_PER_TASK)

    initial_path = F.struct(
        F.lit(0).alias("distance"),
        F.col("node").alias("origin"),
        F.lit(0).alias("edges"),
    )
    best_paths = materialize(origins.select("node", initial_path.alias("way")))
    hops_searched = max_hops = 0
    while max_hops == hops_searched:
        frontier = best_paths.filter(F.col("way.edges") == hops_searched)
        for _ in range(_HOPS_PER_CHECKPOINT - 1):
            frontier = _keep_shortest_paths(
                _extend_paths(hot_keys.join(links, frontier))
            )
        updated_paths = _keep_shortest_paths(
            best_paths.union(_extend_paths(hot_keys.join(links, frontier)))
        )
        best_paths, max_hops = materialize_with_metrics(
            updated_paths, F.max("way.edges")
        )
        hops_searched += _HOPS_PER_CHECKPOINT
    return best_paths.select("node", "way.origin", "way.distance")


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    return endpoints.groupBy("node").agg(
        F.sum(F.when(F.col("end") == "target", F.col("weight")).otherwise(0)).alias(
            "weight_in"
        ),
        F.sum(F.when(F.col("end") == "source", F.col("weight")).otherwise(0)).alias(
            "weight_out"
        ),
    )


def _checkpoint_by_node(links: DataFrame, tasks: int) -> DataFrame:
    """Checkpoint the links partitioned and sorted by join key, so later joins need not shuffle or sort them.

    AQE is disabled because only non-adaptive plans preserve their partitioning and sort order in the checkpoint.
    """
    with with_settings(links.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(
            links.repartition(tasks, "node", SALT_COLUMN).sortWithinPartitions(
                "node", SALT_COLUMN
            )
        )


def _extend_paths(paths_with_links: DataFrame) -> DataFrame:
    path, length = F.col("way"), F.col("length")
    extended = path.withField("distance", path.distance + length).withField(
        "edges", path.edges + (length > 0).cast("int")
    )
    return paths_with_links.select(F.col("target").alias("node"), extended.alias("way"))


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(F.min("way").alias("way"))


def _label_by_min_hash(links: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Set the ``component`` of each ``node`` to the lowest-hash node within the contraction radius."""
    min_label = F.min(F.struct(F.xxhash64(F.lit(seed), "component"), "component"))[
        "component"
    ].alias("component")
    labels = (
        links.withColumn("component", F.explode(F.array("node", "neighbour")))
        .groupBy("node")
        .agg(min_label)
    )
    for _ in range(_CONTRACTION_RADIUS - 1):
        labels = (
            hot_keys.join(links, labels)
            .groupBy(F.col("neighbour").alias("node"))
            .agg(min_label)
        )
    return labels


def _contract_edges(
    edges: DataFrame, hot_keys: HotKeys, labels: DataFrame
) -> DataFrame:
    source_labelled = hot_keys.join(
        edges.select(F.col("source").alias("node"), "target"), labels
    )
    labelled_edges = hot_keys.join(
        source_labelled.toDF("source", "node", "one"), labels.toDF("node", "other")
    )
    return (
        labelled_edges.filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("source"),
            F.greatest("one", "other").alias("target"),
        )
        .distinct()
    )


def _relabel_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each label from an earlier iteration to the component it was later merged into, if any."""
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.select("node", F.coalesce("final", "component").alias("component"))
