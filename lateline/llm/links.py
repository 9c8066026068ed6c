"""Helpers for clustering linked rows: exact deduplication and connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.llm.tasks import Columns, map_batches, save_intermediate
from lateline.operators.graphs import connected_components
from lateline.operators.hot_groups import with_group_totals

EDGES_PER_TASK = 1_000_000


def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    """Return one row per ``fingerprint``, with the smallest ``id`` and the number of ``copies``.

    The fingerprint must determine the other columns. Duplicates are combined map-side before the shuffle.
    """
    first_values = [
        F.first(name).alias(name)
        for name in df.columns
        if name not in ("id", "fingerprint")
    ]
    return df.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *first_values
    )


def build_duplicate_edges(df: DataFrame) -> DataFrame:
    """Build an edge from each ``id`` (``source``) to the smallest id with the same ``fingerprint`` (``target``)."""
    # Materialize this side so adaptive query execution can split a join skewed by a very large duplicate group.
    canonical_ids = save_intermediate(
        df.groupBy("fingerprint").agg(F.min("id").alias("target"))
    )
    return df.join(canonical_ids, "fingerprint").select(
        F.col("id").alias("source"), "target"
    )


def sum_link_counts(duplicate_edges: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return ``node, n_links`` for each duplicate edge's source by summing its target's ``id, n_links`` rows."""
    totals = save_intermediate(
        link_counts.groupBy(F.col("id").alias("target")).agg(
            F.sum("n_links").alias("n_links")
        )
    )
    return (
        duplicate_edges.join(totals, "target")
        .groupBy(F.col("source").alias("node"))
        .agg(F.max("n_links").alias("n_links"))
    )


def smallest_reachable(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component_id`` for each non-isolated node, labelling each component with its smallest node.

    Graphs with at most ``edges_per_task`` edges are processed in memory in a single task. Larger graphs are
    contracted with distributed joins.
    """
    edges = save_intermediate(
        edges.filter(F.col("source") != F.col("target")).select("source", "target")
    )
    if edges.count() <= edges_per_task:
        return save_intermediate(
            map_batches(
                edges.repartition(1),
                _compute_local_components,
                "node long, component_id long",
            )
        )
    components = save_intermediate(connected_components(edges))
    labelled = with_group_totals(
        components, ["component"], "node", component_id=(F.min, F.col("node"))
    )
    return save_intermediate(labelled.select("node", "component_id"))


def find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(num_nodes)``, using union-find."""
    roots = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[sources] != roots[targets]
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
    return roots


def _compute_local_components(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    if edges := [np.stack([batch["source"], batch["target"]]) for batch in batches]:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        yield {
            "node": nodes,
            "component_id": nodes[
                find_component_roots(len(nodes), *endpoints.reshape(2, -1))
            ],
        }
