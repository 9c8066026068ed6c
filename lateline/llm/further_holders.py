"""Match rare seeds to all earlier occurrences, since the first may only quote a passage that a later one has in full."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.llm.arrays import pack_binary, find_run_offsets, slice_by_size
from lateline.llm.cells import (
    RECORDS_AT_ONCE,
    Records,
    pack_records,
    packed_schema,
    coalesce_batches,
    argsort_hashes,
    unpack_records,
    taken,
    assign_task,
    estimate_num_tasks,
)
from lateline.llm.neighbourhoods import MATCH_FIELDS, semi_join_records
from lateline.llm.surroundings import NGRAM_SIZE
from lateline.llm.tasks import Columns, SaveFn, map_batches

RARE_SEED_THRESHOLD = 16

_USES_PER_BLOCK = 256
_OCCURRENCE_FIELDS = ("seed", "uses", "doc_id", "start")
_POSTING_LIST_SCHEMA = (
    "seed long, uses long, asks boolean, size int, doc_id binary, start binary"
)


def find_rarest_seed_occurrences(
    matched: DataFrame, n_words: int, min_words: int, save: SaveFn
) -> DataFrame:
    """Return ``seed, uses, askers, doc_id, start`` for each probe (``asks``) and its seed's occurrences after the first.

    The rarest repeated seed in each window of ``min_words`` unresolved words becomes a probe, however frequent it is.
    Low-frequency seeds already have these matches. Documents after the last probe cannot be sources and are dropped.

    The result is packed into rows by task, with tasks assigned by ``doc_id``.
    """
    num_tasks = estimate_num_tasks(n_words)

    def bucket_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_size(batch["size"].to_numpy(), RECORDS_AT_ONCE):
                posting_lists, scalar_fields = batch[chunk], (
                    "seed",
                    "uses",
                    "askers",
                    "asks",
                    "last_id",
                )
                records = {
                    name: np.repeat(
                        np.asarray(posting_lists[name]),
                        posting_lists["size"].to_numpy(),
                    )
                    for name in scalar_fields
                }
                records |= unpack_records(posting_lists, ("doc_id", "start"))
                indices = np.flatnonzero(records["doc_id"] <= records.pop("last_id"))
                yield pack_records(
                    assign_task(records["doc_id"][indices], num_tasks),
                    taken(records, indices),
                )

    probes = save(
        _select_rarest_seeds(
            matched.filter(F.col("open_words").isNotNull()), num_tasks, min_words
        )
    )
    probe_stats = save(
        probes.groupBy("seed").agg(
            F.max("last_id").alias("last_id"), F.sum("size").alias("askers")
        )
    )
    postings = (
        probes.drop("last_id")
        .union(_build_frequent_seed_postings(matched))
        .join(probe_stats, "seed")
    )
    return save(
        map_batches(
            postings,
            bucket_by_document,
            packed_schema(*_OCCURRENCE_FIELDS, "askers", "asks"),
        )
    )


def find_additional_matches(
    occurrences: DataFrame,
    pairs: DataFrame,
    paired_docs: DataFrame,
    n_words: int,
    save: SaveFn,
) -> DataFrame:
    """Join probes to all postings of the same seed, restricted to the given ``pairs`` of ``paired_docs``."""
    occurrences = save(
        semi_join_records(
            occurrences,
            paired_docs,
            n_words,
            "seed long, doc_id long, start int, asks byte",
        )
    )
    probes = occurrences.filter(F.col("asks") == 1).drop("asks").join(pairs, "doc_id")
    postings = (
        occurrences.filter(F.col("asks") == 0)
        .drop("asks")
        .toDF("seed", "source_id", "origin")
    )
    return probes.join(postings, ["seed", "source_id"]).select(*MATCH_FIELDS)


def _build_posting_lists(seeds: Records, indices: np.ndarray, asks: bool) -> Columns:
    """Group the selected occurrences by seed into posting lists of at most ``_USES_PER_BLOCK`` entries."""
    seeds = taken(
        {name: seeds[name] for name in _OCCURRENCE_FIELDS},
        indices[argsort_hashes(seeds["seed"][indices])],
    )
    offsets = find_run_offsets(
        seeds["seed"], np.arange(len(indices)) // _USES_PER_BLOCK
    )
    doc_ids = seeds["doc_id"].astype(np.int64)
    return {name: seeds[name][offsets[:-1]] for name in ("seed", "uses")} | {
        "asks": np.full(len(offsets) - 1, asks),
        "size": np.diff(offsets),
        "doc_id": pack_binary(doc_ids, offsets),
        "start": pack_binary(seeds["start"].astype(np.int32), offsets),
        "last_id": np.maximum.reduceat(doc_ids, offsets[:-1]),
    }


def _find_window_minima(
    starts: np.ndarray,
    counts: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return the indices of frequent seeds with the leftmost minimum count in some window within their span.

    Seeds must be sorted by start. Each window covers ``window_size`` positions.
    """
    candidates = np.flatnonzero(counts > RARE_SEED_THRESHOLD)
    lower = span_starts[candidates] - 1
    upper = span_ends[candidates]
    for step in range(1, window_size):
        left = (candidates - step).clip(min=0)
        right = (candidates + step).clip(max=len(counts) - 1)
        lower = np.where(
            (left < candidates) & (counts[left] <= counts[candidates]),
            np.maximum(lower, starts[left]),
            lower,
        )
        upper = np.where(
            counts[right] < counts[candidates], np.minimum(upper, starts[right]), upper
        )
        remaining = np.flatnonzero(upper - lower > window_size)
        candidates = candidates[remaining]
        lower = lower[remaining]
        upper = upper[remaining]
    return candidates[upper - lower > window_size]


def _select_rarest_seeds(
    candidates: DataFrame, num_tasks: int, min_words: int
) -> DataFrame:
    fields = (*_OCCURRENCE_FIELDS, "open_before", "open_words")

    def select_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for packed in coalesce_batches(batches):
            seeds = unpack_records(packed, fields)
            doc_indices = (
                pa.array(seeds["doc_id"])
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
            positions = (doc_indices << 32) + seeds["start"]
            order = np.argsort(positions)
            span_starts = positions - seeds["open_before"]
            span_ends = positions + seeds["open_words"]
            window_size = min_words - NGRAM_SIZE + 1
            probe_indices = order[
                _find_window_minima(
                    positions[order],
                    seeds["uses"][order],
                    span_starts[order],
                    span_ends[order] - NGRAM_SIZE + 1,
                    window_size,
                )
            ]
            yield _build_posting_lists(seeds, probe_indices, asks=True)

    by_document = candidates.select("task", "size", *fields).repartitionById(
        num_tasks, "task"
    )
    return map_batches(
        by_document, select_probes, f"{_POSTING_LIST_SCHEMA}, last_id long"
    )


def _build_frequent_seed_postings(matched: DataFrame) -> DataFrame:
    """Build posting lists of at most ``_USES_PER_BLOCK`` entries for the later occurrences of each frequent seed."""

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for packed in coalesce_batches(batches, RECORDS_AT_ONCE):
            seeds = unpack_records(packed, _OCCURRENCE_FIELDS)
            yield _build_posting_lists(
                seeds, np.flatnonzero(seeds["uses"] > RARE_SEED_THRESHOLD), asks=False
            )

    packed_seeds = matched.filter(F.col("seed").isNotNull()).select(
        "size", *_OCCURRENCE_FIELDS
    )
    return map_batches(packed_seeds, build_postings, _POSTING_LIST_SCHEMA)
