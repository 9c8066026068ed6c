"""Near-duplicate detection for embeddings using binary quantization and locality-sensitive hashing (LSH).

1. Deduplicate identical vectors and encode each as a binary code with a correction factor.
2. Bucket the codes by bands of their sign bits. Band width grows with the table to keep bucket sizes stable.
   Oversized buckets are split into blocks, and each pair of blocks (a tile) is processed independently.
3. Estimate all cosine similarities within each tile from the codes. A pair is a candidate only if its upper
   confidence bound reaches the threshold, and only in the first band where it collides.
4. Fetch the vectors of the candidate pairs and compute their exact cosine similarities.

Pairs are only materialized as bitmaps within a tile, so the shuffle has one row per vector and tile.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.llm.arrays import pack_binary, unpack_binary
from lateline.llm.binary_codes import (
    CODE_COLUMNS,
    Codes,
    compute_band_keys,
    choose_bands,
    pairwise_cosine_similarity,
    normalize_vectors,
)
from lateline.llm.links import (
    build_duplicate_edges,
    sum_link_counts,
    deduplicate_by_fingerprint,
    find_component_roots,
    smallest_reachable,
)
from lateline.llm.tasks import Columns, map_batches, map_groups, save_intermediate
from lateline.operators.hot_groups import make_group_splitter

_TILE_KEYS = ("dimension", "band", "key", "low_block", "high_block")
_MIN_BAND_WIDTH = 4


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    confidence: float = 5.0,
    block_size: int = 1536,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows and return ``vec_id, n_links, component_id, kept`` for each.

    A candidate pair is linked if its cosine similarity is at least ``threshold`` (inclusive); pairs below it are
    never linked. A pair at the threshold shares a bucket with probability ``recall``, which rises with similarity.
    Its estimate may be off by up to ``confidence`` standard errors. ``n_links`` counts the other directly linked
    rows, ``component_id`` is the smallest id in the connected component, and ``kept`` marks the row with that id.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Vectors of different
    dimensions are not linked to each other. A row with a null id has no links, has a null component and is kept.
    Rows that share an id are all returned in one component. Other columns are not read. Exact duplicates add no
    comparisons, but counting links within a cluster of distinct near-duplicates is quadratic in its size.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = (
        F.xxhash64(F.lit(salt), "embedding").alias(salt) for salt in ("first", "second")
    )
    valid = valid.withColumn("fingerprint", F.struct(*hashes))
    distinct = save_intermediate(deduplicate_by_fingerprint(valid).drop("fingerprint"))
    duplicate_edges = save_intermediate(build_duplicate_edges(valid))

    band_width = max(
        _MIN_BAND_WIDTH,
        math.ceil(math.log2(max(1, 1.5 * distinct.count() / block_size))),
    )
    bands = choose_bands(band_width, threshold, recall, seed)
    tiles = _tiles(_encode_embeddings(distinct, bands, seed), block_size)
    links = _verify_candidate_pairs(
        _find_candidate_pairs(tiles, bands, threshold, confidence).join(distinct, "id"),
        threshold,
    )

    link_counts = links.select("id", "n_links").union(
        distinct.select("id", F.col("copies") - 1)
    )
    components = smallest_reachable(duplicate_edges.union(links.select("id", "root")))
    nodes = rows.select(F.col("id").alias("node")).join(
        sum_link_counts(duplicate_edges, link_counts), "node", "left"
    )
    component = F.coalesce("component_id", "node")
    return nodes.join(components, "node", "left").select(
        F.col("node").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def _encode_embeddings(vectors: DataFrame, bands: np.ndarray, seed: int) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for dimension in pc.unique(batch["dimension"]):
                subset = batch.filter(pc.equal(batch["dimension"], dimension))
                codes = Codes.of(
                    normalize_vectors(_to_matrix(subset["embedding"])), seed
                )
                keys = pa.FixedSizeListArray.from_arrays(
                    compute_band_keys(codes.signs, bands).ravel(), len(bands)
                )
                yield {
                    "id": subset["id"],
                    "dimension": subset["dimension"],
                    "keys": keys,
                } | codes.stored()

    with_dimension = vectors.select(
        "id", "embedding", F.size("embedding").alias("dimension")
    )
    return save_intermediate(
        map_batches(
            with_dimension,
            encode,
            f"id long, dimension int, keys array<long>, {CODE_COLUMNS}",
        )
    )


def _tiles(codes: DataFrame, block_size: int) -> DataFrame:
    """Assign codes to tiles, replicating each code for every band and every block of its bucket in that band."""
    banded = codes.select("*", F.posexplode("keys").alias("band", "key")).drop("keys")
    blocks = make_group_splitter(banded, ["dimension", "band", "key"], block_size)(
        banded
    )
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("id"), F.col("parts")))
    block_pairs = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tile_columns = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return block_pairs.withColumns(tile_columns).drop("parts", "partner")


def _find_candidate_pairs(
    tiles: DataFrame, bands: np.ndarray, threshold: float, confidence: float
) -> DataFrame:
    """Return each tile's candidate vectors. ``partners`` is a bitmap over those candidates, ordered by id."""

    def find_candidates(tile: pa.Table) -> Columns:
        tile = tile.sort_by("id")
        codes = Codes.read(tile)
        block = tile["block"].to_numpy()
        band, low_block, high_block = (
            tile[name][0].as_py() for name in ("band", "low_block", "high_block")
        )
        left = np.flatnonzero(block == low_block)
        right = np.flatnonzero(block == high_block)
        left_codes = codes[left]
        right_codes = codes[right]
        is_candidate = (
            left_codes.estimates(right_codes)
            >= threshold
            - confidence * left_codes.deviations(right_codes, threshold)[:, None]
        )
        is_candidate, left, right = _compact_pair_matrix(
            np.triu(is_candidate, 1) if low_block == high_block else is_candidate,
            left,
            right,
        )
        for keys in compute_band_keys(codes.signs, bands[:band]).T:
            is_candidate &= keys[left, None] != keys[right]
        is_candidate, left, right = _compact_pair_matrix(is_candidate, left, right)

        indices = np.union1d(left, right)
        adjacency = np.zeros((len(indices), len(indices)), bool)
        adjacency[
            np.ix_(np.searchsorted(indices, left), np.searchsorted(indices, right))
        ] = is_candidate
        bitmaps = np.packbits(adjacency, axis=1)
        key_columns = {
            name: tile[name].to_numpy()[indices] for name in ("id", *_TILE_KEYS)
        }
        return key_columns | {
            "partners": pack_binary(
                bitmaps, np.arange(len(bitmaps) + 1) * bitmaps.shape[1]
            )
        }

    schema = ", ".join(f"{name} long" for name in ("id", *_TILE_KEYS))
    return save_intermediate(
        map_groups(
            tiles.groupBy(*_TILE_KEYS), find_candidates, f"{schema}, partners binary"
        )
    )


def _verify_candidate_pairs(candidates: DataFrame, threshold: float) -> DataFrame:
    """Verify candidates by exact cosine similarity and return each ``id``'s link count and component root per tile."""

    def verify(tile: pa.Table) -> Columns:
        tile, all_indices = tile.sort_by("id"), np.arange(len(tile))
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _to_matrix(tile["embedding"])
        adjacency = np.unpackbits(
            unpack_binary(tile["partners"])[0].reshape(len(tile), -1),
            axis=1,
            count=len(tile),
        )
        linked, left, right = _compact_pair_matrix(
            adjacency.view(bool), all_indices, all_indices
        )
        linked &= pairwise_cosine_similarity(vectors[left], vectors[right]) >= threshold
        sources, targets = (
            side[index] for side, index in zip((left, right), np.nonzero(linked))
        )
        link_counts = np.bincount(sources, copies[targets], len(tile)) + np.bincount(
            targets, copies[sources], len(tile)
        )
        return {
            "id": ids,
            "n_links": link_counts.astype(np.int64),
            "root": ids[find_component_roots(len(tile), sources, targets)],
        }

    return save_intermediate(
        map_groups(
            candidates.groupBy(*_TILE_KEYS), verify, "id long, n_links long, root long"
        )
    )


def _compact_pair_matrix(
    pairs: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop empty rows and columns from a pair matrix and return it with the remaining row and column indices."""
    row_mask = pairs.any(axis=1)
    column_mask = pairs.any(axis=0)
    return pairs[row_mask][:, column_mask], left[row_mask], right[column_mask]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
