"""Match seeds to their first occurrence. Most occur once, so they are shuffled packed and never exploded into rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.llm.arrays import find_run_offsets
from lateline.llm.cells import (
    RECORDS_AT_ONCE,
    Records,
    pack_records,
    packed_schema,
    coalesce_batches,
    argsort_hashes,
    compute_in_chunks,
    unpack_records,
    taken,
    assign_task,
    estimate_num_tasks,
)
from lateline.llm.tasks import Columns, SaveFn, map_batches, map_texts

FIRST_OCCURRENCE_FIELDS = ("seed", "uses", "source_id", "origin")

_OCCURRENCE_DTYPES = {"seed": np.int64, "doc_id": np.int64, "start": np.int32}
_OCCURRENCE_SCHEMA = "seed long, doc_id long, start int"
_SEED_FIELDS = (*_OCCURRENCE_DTYPES, "role")
_RARE, _FIRST_OF_COMMON, _COMMON = range(3)
_FREQUENT_SEED_THRESHOLD = 16
_SEEDS_PER_PACKED_ROW = 256


def find_first_occurrences(
    texts: DataFrame, extract_seeds: Callable[[pa.RecordBatch], Records], save: SaveFn
) -> DataFrame:
    """Return ``doc_id, start, source_id, origin`` for each ``seed, doc_id, start`` whose seed is in an earlier document.

    For a seed that is frequent within a batch, only its first occurrence in that batch is shuffled to its bucket.
    The rest are joined to the result. Both sides are materialized so adaptive query execution can split skewed seeds.
    """
    packed_seeds = save(
        map_texts(
            texts,
            lambda batch: _pack_seeds_with_roles(
                compute_in_chunks(batch, "text", extract_seeds)
            ),
            packed_schema(*_SEED_FIELDS),
        )
    )
    num_buckets = estimate_num_tasks(packed_seeds.agg(F.sum("size")).first()[0] or 0)

    def bucket_by_seed(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for packed in coalesce_batches(batches, RECORDS_AT_ONCE):
            seeds = unpack_records(packed, _SEED_FIELDS)
            yield pack_records(assign_task(seeds["seed"], num_buckets), seeds)

    def match_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for bucket in coalesce_batches(batches):
            seeds = _with_first_occurrences(unpack_records(bucket, _SEED_FIELDS))
            yield taken(
                seeds,
                (seeds["doc_id"] > seeds["source_id"])
                | (seeds["role"] == _FIRST_OF_COMMON),
            )

    def unpack_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            unpack_records(packed, _OCCURRENCE_DTYPES)
            for packed in coalesce_batches(batches, 1)
        )

    bucketed = map_batches(
        packed_seeds.filter(F.col("task") >= 0),
        bucket_by_seed,
        packed_schema(*_SEED_FIELDS),
    ).repartitionById(num_buckets, "task")
    matched = save(
        map_batches(
            bucketed,
            match_seeds,
            f"{_OCCURRENCE_SCHEMA}, role byte, source_id long, origin int",
        )
    )
    first_occurrences = save(
        matched.filter(F.col("role") == _FIRST_OF_COMMON)
        .select("seed", "source_id", "origin")
        .distinct()
    )
    frequent_matches = save(
        map_batches(
            packed_seeds.filter(F.col("task") < 0),
            unpack_occurrences,
            _OCCURRENCE_SCHEMA,
        )
    ).join(first_occurrences, "seed")
    return (
        matched.drop("role")
        .union(frequent_matches)
        .filter(F.col("source_id") < F.col("doc_id"))
    )


def aggregate_seeds(seeds: Records) -> Records:
    """Return the occurrence count and first occurrence of each seed. The input must be sorted by seed."""
    offsets = find_run_offsets(seeds["seed"])
    source_ids = np.minimum.reduceat(seeds["doc_id"], offsets[:-1])
    in_first_doc = seeds["doc_id"] == np.repeat(source_ids, np.diff(offsets))
    source_starts = np.minimum.reduceat(
        np.where(in_first_doc, seeds["start"], seeds["start"].max(initial=0)),
        offsets[:-1],
    )
    return dict(
        zip(
            FIRST_OCCURRENCE_FIELDS,
            (seeds["seed"][offsets[:-1]], np.diff(offsets), source_ids, source_starts),
        )
    )


def _with_first_occurrences(seeds: Records) -> Records:
    seeds = taken(seeds, argsort_hashes(seeds["seed"]))
    seed_stats = aggregate_seeds(seeds)
    return seeds | {
        name: np.repeat(seed_stats[name], seed_stats["uses"])
        for name in FIRST_OCCURRENCE_FIELDS[1:]
    }


def _pack_seeds_with_roles(occurrences: Records) -> Columns:
    """Assign roles to a batch's seeds and pack them into small rows. Rows that skip bucketing get a negative ``task``."""
    seeds = _with_first_occurrences(
        {
            name: occurrences[name].astype(dtype)
            for name, dtype in _OCCURRENCE_DTYPES.items()
        }
    )
    is_first = (seeds["doc_id"] == seeds["source_id"]) & (
        seeds["start"] == seeds["origin"]
    )
    roles = np.where(seeds["uses"] < _FREQUENT_SEED_THRESHOLD, _RARE, _COMMON).astype(
        np.int8
    )
    first_indices = np.flatnonzero(is_first & (roles == _COMMON))
    roles[first_indices[find_run_offsets(seeds["seed"][first_indices])[:-1]]] = (
        _FIRST_OF_COMMON
    )
    skips_bucketing = roles == _COMMON
    task_ids = (
        np.where(
            skips_bucketing, -np.cumsum(skips_bucketing), np.cumsum(~skips_bucketing)
        )
        // _SEEDS_PER_PACKED_ROW
    )
    return pack_records(
        task_ids, {name: seeds[name] for name in _OCCURRENCE_DTYPES} | {"role": roles}
    )
