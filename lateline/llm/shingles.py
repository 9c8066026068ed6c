"""Compute word shingle sets and prefilter those that cannot have a near-duplicate.

Similar sets share most of their shingles. Shingles exclusive to a single row are therefore counted first, across the
whole corpus, and rows with too many of them are pruned from the search. This eliminates most rows.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lateline.llm.arrays import distinct, pack_binary, find_run_offsets, unpack_binary
from lateline.llm.tasks import MIB, Columns, map_groups, map_texts, save_intermediate
from lateline.llm.words import spaced_words

_TEXT_BYTES_PER_BUCKET = 16 * MIB
# Sentinel document key for a shingle already known to occur in multiple rows.
_SHARED_SHINGLE_MARKER = 0


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text shorter than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = spaced_words(texts)
    ngrams = words.grams(shingle_size)
    spans = pairwise(words.bounds.tolist())
    return [
        distinct(ngrams[start : max(end - shingle_size + 1, min(start + 1, end))])
        for start, end in spans
    ]


def prefilter_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return ``id, n_shingles`` for every row, plus ``fingerprint, least, shingles`` if it can meet the threshold."""
    keyed_df = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        "text",
        F.xxhash64("doc_id", "text").alias("holder"),
    )
    with_counts_df = keyed_df.join(
        _count_exclusive_shingles(keyed_df, shingle_size), "holder", "left"
    )

    def prefilter_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], shingle_size)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        max_overlap = sizes - batch["private"].fill_null(0).to_numpy()
        candidate_mask = (sizes > 0) & (
            max_overlap * threshold.denominator >= sizes * threshold.numerator
        )
        serialized_sets = [
            shingle_set.tobytes() if is_candidate else None
            for shingle_set, is_candidate in zip(shingle_sets, candidate_mask)
        ]
        return {
            "id": batch["id"],
            "n_shingles": sizes,
            "fingerprint": [
                serialized and xxh3_128_digest(serialized)
                for serialized in serialized_sets
            ],
            "least": [
                shingle_set[0] if is_candidate else None
                for shingle_set, is_candidate in zip(shingle_sets, candidate_mask)
            ],
            "shingles": serialized_sets,
        }

    schema = "id long, n_shingles long, fingerprint binary, least long, shingles binary"
    return save_intermediate(
        map_texts(with_counts_df.drop("holder"), prefilter_batch, schema)
    )


def _count_exclusive_shingles(keyed_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return a lower bound on the exclusive shingle count (``private``) for each document key (``holder``).

    Each batch deduplicates its shingles and packs them by bucket before the shuffle. The bucket count scales with
    the input to keep buckets small. Within a bucket, shingles are identified by 32 bits. A hash collision makes
    them appear shared, which can keep an extra candidate but never drops one.
    """
    text_bytes = keyed_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(1, math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET))

    def partition_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], shingle_size)
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        run_offsets = find_run_offsets(shingles[order])
        unique_indices = order[run_offsets[:-1]]
        doc_keys = np.repeat(
            batch["holder"].to_numpy(),
            [len(shingle_set) for shingle_set in shingle_sets],
        )
        doc_keys[unique_indices[np.diff(run_offsets) > 1]] = _SHARED_SHINGLE_MARKER
        # Restore row order so that equal document keys are adjacent and compress well.
        output_indices = np.sort(unique_indices)
        shingles = shingles[output_indices]
        return _pack_by_bucket(
            (shingles >> 32) % n_buckets,
            shingles=shingles.astype(np.int32),
            holders=doc_keys[output_indices],
        )

    def count_bucket_singletons(bucket: pa.Table) -> Columns:
        doc_keys, counts = _count_singleton_shingles(
            unpack_binary(bucket["shingles"], np.int32)[0],
            unpack_binary(bucket["holders"], np.int64)[0],
        )
        return _pack_by_bucket(
            doc_keys % n_buckets, holders=doc_keys, counts=counts.astype(np.int32)
        )

    bucketed_df = map_texts(
        keyed_df.select("holder", "text"),
        partition_shingles,
        "bucket long, shingles binary, holders binary",
    )
    partial_counts_df = map_groups(
        bucketed_df.groupBy("bucket"),
        count_bucket_singletons,
        "bucket long, holders binary, counts binary",
    )
    return save_intermediate(
        map_groups(
            partial_counts_df.groupBy("bucket"),
            _sum_counts_by_document,
            "holder long, private long",
        )
    )


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> Columns:
    """Pack the arrays into one row per bucket, preserving input order within each bucket."""
    keys = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
    offsets = find_run_offsets(keys >> 32)
    order = keys & 0xFFFFFFFF
    return {"bucket": keys[offsets[:-1]] >> 32} | {
        name: pack_binary(array[order], offsets) for name, array in columns.items()
    }


def _count_singleton_shingles(
    shingles: np.ndarray, doc_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of documents with shingles that occur exactly once, and the number of such shingles in each."""
    keys = shingles.astype(np.int64) << 32 | np.arange(len(shingles))
    keys.sort()
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (keys[1:] ^ keys[:-1]) >> 32 != 0
    singleton_doc_keys = np.sort(
        doc_keys[keys[is_boundary[1:] & is_boundary[:-1]] & 0xFFFFFFFF]
    )
    singleton_doc_keys = singleton_doc_keys[
        singleton_doc_keys != _SHARED_SHINGLE_MARKER
    ]
    run_offsets = find_run_offsets(singleton_doc_keys)
    return singleton_doc_keys[run_offsets[:-1]], np.diff(run_offsets)


def _sum_counts_by_document(bucket: pa.Table) -> Columns:
    doc_keys = pa.array(
        unpack_binary(bucket["holders"], np.int64)[0]
    ).dictionary_encode()
    counts, _ = unpack_binary(bucket["counts"], np.int32)
    return {
        "holder": doc_keys.dictionary,
        "private": np.bincount(doc_keys.indices, counts),
    }
