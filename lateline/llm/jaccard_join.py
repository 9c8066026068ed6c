"""An exact Jaccard self-join over word shingles using a token-group matrix (based on Li, Yu and Koudas, 2021).

1. Deduplicate identical sets and partition similar ones into groups of bounded size.
2. Store each group's union of shingles. The unions form a sparse matrix with one row per entry.
3. Look up each group's rarest shingles in the matrix to find every group that could contain a match (prefix
   filtering). Boilerplate occurs in many groups, so it falls outside the prefix.
4. Use each set's overlap with a candidate group's union as an upper bound on its similarity to all members, and
   compare it with the members only if that bound reaches the threshold.

Shingles are compared by 64-bit hashes. No step emits the pairs of documents within a group.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateline.llm.links import (
    build_duplicate_edges,
    sum_link_counts,
    deduplicate_by_fingerprint,
    find_component_roots,
    smallest_reachable,
)
from lateline.llm.set_groups import STORED_COLUMNS, SetGroup, form_groups
from lateline.llm.shingles import prefilter_shingle_sets
from lateline.llm.tasks import map_rows, save_intermediate

# Parallel arrays holding each set's id, number of linked rows and component root.
_LINK_RESULTS_SCHEMA = "id array<long>, n_links array<long>, root array<long>"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    group_size: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return ``doc_id, n_shingles, component_id`` for every row.

    ``n_shingles`` is the size of the shingle set, and ``component_id`` is the smallest id in the connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. Two rows are linked when their shingle sets have a
    Jaccard similarity of at least ``threshold`` (inclusive). Texts are not truncated, and a text shorter than a
    shingle becomes a single shingle. A null or blank text has an empty set and no links, as does a row with a null
    id, whose component is null. Rows that share an id are all returned in one component. Other columns are not read.

    ``count_links`` adds ``n_links``, the number of other directly linked rows. This requires every link, so it is
    quadratic in the size of a cluster of distinct near-duplicates. Otherwise, already connected groups are skipped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator()
    sets = prefilter_shingle_sets(docs, shingle_words, exact_threshold)
    candidates = sets.dropna(subset=["id", "fingerprint"])
    groups = _build_groups(
        deduplicate_by_fingerprint(candidates), group_size, exact_threshold
    )
    probes = _build_prefix_probes(groups, exact_threshold)
    cross_group_links = (
        _find_all_links(groups, probes, exact_threshold)
        if count_links
        else _find_spanning_links(groups, probes, exact_threshold)
    )

    duplicate_edges = build_duplicate_edges(candidates)
    links = _explode_link_results(groups).union(cross_group_links)
    components = smallest_reachable(duplicate_edges.union(links.select("id", "root")))
    result = sets.select(F.col("id").alias("node"), "n_shingles").join(
        components, "node", "left"
    )
    result = result.withColumn("component_id", F.coalesce("component_id", "node"))
    if count_links:
        result = result.join(
            sum_link_counts(duplicate_edges, links), "node", "left"
        ).fillna({"n_links": 0})
    return result.withColumnRenamed("node", "doc_id")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each cluster found by ``cluster_near_duplicates``.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are all kept. Rows
    are filtered by id alone, so texts are only compared to break ties between rows that share an id.
    """
    id_counts = (
        cluster_near_duplicates(docs, **options)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    affected = save_intermediate(id_counts.filter(~is_canonical | (F.col("count") > 1)))
    unaffected = docs.join(affected.select("doc_id"), "doc_id", "anti").select(
        docs["*"]
    )
    repeated_ids = affected.filter(is_canonical).select("doc_id")
    if repeated_ids.isEmpty():
        return unaffected
    tied_rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        repeated_ids, "doc_id", "semi"
    )
    deduplicated = tied_rows.groupBy("doc_id").agg(
        F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
    )
    return unaffected.union(deduplicated.select("row.*"))


def _build_groups(sets: DataFrame, group_size: int, threshold: Fraction) -> DataFrame:
    """Build one row per ``group``, keyed by its first member's id. Range partitioning splits clusters of any size."""

    def build_group_rows(rows: Iterable[dict]) -> Iterator[dict]:
        for group, linked in form_groups(rows, group_size, threshold):
            roots = find_component_roots(len(group.ids), *np.nonzero(linked))
            link_results = {
                "id": group.ids,
                "n_links": linked @ group.copies - 1,
                "root": group.ids[roots],
            }
            yield {
                "group": group.ids[0],
                "connected": not roots.any(),
                "tokens": group.union,
            } | link_results | group.stored()

    sorted_sets = (
        sets.drop("fingerprint")
        .repartitionByRange("least", "id")
        .sortWithinPartitions("least", "id")
    )
    stored_schema = ", ".join(f"`{name}` binary" for name in STORED_COLUMNS)
    schema = f"group long, connected boolean, tokens array<long>, {_LINK_RESULTS_SCHEMA}, {stored_schema}"
    return save_intermediate(map_rows(sorted_sets, build_group_rows, schema))


def _build_prefix_probes(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``token`` in a member's prefix that also occurs in other groups, with bounds for size filtering."""
    group_tokens = groups.select("group", F.explode("tokens").alias("token"))
    token_counts = save_intermediate(
        group_tokens.groupBy("token").count().filter(F.col("count") > 1)
    )
    shared_tokens = group_tokens.join(token_counts, "token").groupBy("group")
    shared_tokens = shared_tokens.agg(
        F.collect_list("token").alias("shared"),
        F.collect_list("count").alias("heights"),
    )

    def select_probes(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            group = SetGroup.read(row)
            frequencies = np.ones(len(group.union), np.int64)
            _, union_indices, shared_indices = np.intersect1d(
                group.union, row["shared"], return_indices=True
            )
            frequencies[union_indices] = np.take(row["heights"], shared_indices)
            min_sizes, max_partner_sizes = group.prefixes(frequencies, threshold)
            is_probe = (max_partner_sizes > 0) & (frequencies > 1)
            probes = {
                "token": group.union[is_probe],
                "size": min_sizes[is_probe],
                "partner_size": max_partner_sizes[is_probe],
            }
            yield {
                "group": row["group"],
                "connected": row["connected"],
                "members": len(group.ids),
            } | probes

    groups_with_tokens = groups.select("group", "connected", *STORED_COLUMNS).join(
        shared_tokens, "group"
    )
    array_columns = ("token", "size", "partner_size")
    schema = f"group long, connected boolean, members int, {', '.join(f'{name} array<long>' for name in array_columns)}"
    return save_intermediate(
        map_rows(groups_with_tokens, select_probes, schema).select(
            "group", "connected", "members", _explode_zipped(*array_columns)
        )
    )


def _find_all_links(
    groups: DataFrame, probes: DataFrame, threshold: Fraction
) -> DataFrame:
    return _opened(
        groups,
        _find_candidate_group_pairs(probes.withColumn("side", F.col("group"))),
        threshold,
    )


def _find_spanning_links(
    groups: DataFrame, probes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find enough cross-group links to compute the exact connected components.

    The first pass compares each group only with the largest connected group for each of its tokens, which connects
    a cluster of near-duplicates in linear time. The second pass compares the remaining groups with overlapping
    prefixes, unless all their members are already connected.
    """
    hub = F.max(F.struct("connected", "members", "group"))["group"].alias("other")
    hub_pairs = save_intermediate(
        _deduplicate_pairs(
            probes.join(save_intermediate(probes.groupBy("token").agg(hub)), "token")
        )
    )
    hub_links = _opened(groups, hub_pairs, threshold)
    partial_components = smallest_reachable(
        _explode_link_results(groups)
        .union(hub_links)
        .select("id", "root")
        .toDF("source", "target")
    )
    component_key = F.struct(
        "connected",
        F.coalesce(F.when(F.col("connected"), F.col("component")), "group").alias(
            "name"
        ),
    )
    keyed_probes = probes.join(
        partial_components.toDF("group", "component"), "group", "left"
    ).withColumn("side", component_key)
    remaining_pairs = _find_candidate_group_pairs(save_intermediate(keyed_probes)).join(
        hub_pairs, ["source", "target"], "anti"
    )
    return hub_links.union(_opened(groups, remaining_pairs, threshold))


def _find_candidate_group_pairs(probes: DataFrame) -> DataFrame:
    """Return pairs of groups that share a prefix token, pass the size filter and have different ``side`` values.

    Only entries that can belong to the smaller set of a pair are indexed. Pairs with the same ``side`` are never
    generated.
    """
    index = probes.filter("size <= partner_size").select(
        "token", "side", "group", "size", "partner_size"
    )
    index = index.toDF("token", "far_side", "other", "far_size", "far_partner_size")
    size_filter = (F.col("far_size") <= F.col("partner_size")) & (
        F.col("size") <= F.col("far_partner_size")
    )
    size_bounds = index.groupBy("token", "far_side").agg(
        F.min("far_size").alias("far_size"),
        F.max("far_partner_size").alias("far_partner_size"),
    )
    candidates = probes.join(size_bounds, "token").filter(
        (F.col("side") != F.col("far_side")) & size_filter
    )
    return _deduplicate_pairs(
        candidates.drop("far_size", "far_partner_size")
        .join(index, ["token", "far_side"])
        .filter(size_filter)
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = F.least("group", "other").alias("source"), F.greatest(
        "group", "other"
    ).alias("target")
    return pairs.filter(F.col("group") != F.col("other")).select(*endpoints).distinct()


def _opened(groups: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify candidate group pairs and return ``id, n_links, root`` rows for pairs with at least one link."""

    def compare_groups(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            left = SetGroup.read(row["one"])
            right = SetGroup.read(row["other"])
            if (linked := left.links_to(right, threshold)).any():
                ids, (left_indices, right_indices) = np.append(
                    left.ids, right.ids
                ), np.nonzero(linked)
                link_counts = np.append(linked @ right.copies, left.copies @ linked)
                yield {
                    "id": ids,
                    "n_links": link_counts,
                    "root": ids[
                        find_component_roots(
                            len(ids), left_indices, right_indices + len(left.ids)
                        )
                    ],
                }

    serialized = groups.select("group", F.struct(*STORED_COLUMNS))
    group_pairs = pairs.join(serialized.toDF("source", "one"), "source").join(
        serialized.toDF("target", "other"), "target"
    )
    return save_intermediate(
        _explode_link_results(
            map_rows(
                group_pairs.select("one", "other"), compare_groups, _LINK_RESULTS_SCHEMA
            )
        )
    )


def _explode_link_results(packed: DataFrame) -> DataFrame:
    return packed.select(_explode_zipped("id", "n_links", "root"))


def _explode_zipped(*array_columns: str) -> Column:
    return F.inline(F.arrays_zip(*array_columns))
