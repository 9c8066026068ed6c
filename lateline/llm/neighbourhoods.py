"""Filter short matches by context similarity to separate candidate passages from coincidental overlaps."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lateline.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    expand_ranges,
    find_row_indices,
    find_run_offsets,
    slice_by_size,
    unpack_binary,
)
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
    estimate_shuffle_passes,
    smallest_int_dtype,
)
from lateline.llm.tasks import MIB, Columns, map_batches

MATCH_FIELDS = ("doc_id", "start", "source_id", "origin")

_MATCH_SCHEMA = "doc_id long, start int, source_id long, origin int"
_PAIR_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_POSITION_BITS = 24
_COMPARISON_BATCH_SIZE = 1 << 15
_SOURCE_WORDS_PER_TASK = 16 * MIB
_STREAM_GROUP_SIZE = 4


class WordFingerprints:
    """Concatenated word fingerprints for one task's texts, with padding before and after each text.

    ``marks`` holds one byte per word. The optional ``high_marks`` column adds a second byte.
    """

    def __init__(self, texts: pa.Table, padding: bytes):
        texts = texts.sort_by("id")
        byte_planes = (
            padding.join([b"", *column.to_pylist(), b"\0"])
            for column in texts.drop_columns("id").columns
        )
        low, *high = (np.frombuffer(plane, np.uint8) for plane in byte_planes)
        self.content = low | high[0].astype(np.uint16) << 8 if high else low
        self._lengths = pc.binary_length(texts["marks"]).to_numpy()
        self._offsets = lengths_to_offsets(self._lengths + len(padding))
        self._runs = find_run_offsets(texts["id"].to_numpy())
        self._ids = texts["id"].take(self._runs[:-1])

    def locate(
        self, ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's input index and context window offset in ``content``, once per text with its id."""
        groups = pc.index_in(ids.astype(np.int64), self._ids).to_numpy()
        counts = np.diff(self._runs)[groups]
        indices = np.repeat(np.arange(len(ids)), counts)
        rows = expand_ranges(self._runs[groups], counts)
        # When rows share an id, a match from one row may be out of bounds in another.
        in_bounds = positions[indices] <= self._lengths[rows]
        return indices[in_bounds], (self._offsets[rows] + positions[indices])[in_bounds]

    def words_from(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of words remaining in the text at each offset returned by ``locate``."""
        rows = find_row_indices(self._offsets, offsets)
        return self._offsets[rows] + self._lengths[rows] - offsets


def filter_by_context_similarity(
    matches: DataFrame,
    fingerprints: DataFrame,
    n_words: int,
    radius: int,
    similarity_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    leading_only: bool = False,
) -> Iterator[DataFrame]:
    """Keep matches whose context windows in the two texts, ``radius`` words on each side, pass ``similarity_fn``.

    Windows are compared on one byte of each word's hash, so collisions can only overestimate similarity. With
    ``leading_only``, a match that directly follows another in both texts may be dropped.

    ``matches`` holds records packed by document task, and ``fingerprints`` holds the hash bytes by ``id``. The
    fingerprints around the matches are shuffled to the source tasks, each once per task. Each returned DataFrame
    covers one shard of the documents.
    """
    width = 2 * radius
    n_tasks = estimate_num_tasks(n_words)
    n_cores = matches.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(min(n_tasks, n_cores), math.ceil(n_words / _SOURCE_WORDS_PER_TASK))
    loads, match_bytes = _loads(matches, n_blocks)
    # Mitigate skew by replicating heavily matched source blocks across several tasks.
    replicas = 1 + loads * n_blocks // (2 * loads.sum() + 1)
    task_offsets = lengths_to_offsets(replicas)
    n_passes = min(
        n_tasks,
        estimate_shuffle_passes(
            2 * match_bytes + min(width * int(loads.sum()), n_blocks * n_words), n_words
        ),
    )

    def pack_contexts(
        docs: WordFingerprints, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, RECORDS_AT_ONCE):
            records = (
                _keep_leading_matches(unpack_records(batch, MATCH_FIELDS))
                if leading_only
                else unpack_records(batch, MATCH_FIELDS)
            )
            indices, offsets = docs.locate(records["doc_id"], records["start"])
            block = assign_task(records["source_id"][indices], n_blocks)
            sort_keys = (
                task_offsets[block] + assign_task(offsets >> 10, replicas[block])
            ) << 40 | offsets
            order = np.argsort(sort_keys)
            sort_keys = sort_keys[order]
            indices = indices[order]
            for chunk in slice_by_size(
                count_new_fingerprints(sort_keys, width), 2 * MIB
            ):
                targets = sort_keys[chunk] >> 40
                n_new = count_new_fingerprints(sort_keys[chunk], width)
                context = gather_ranges(
                    docs.content,
                    sort_keys[chunk] - (targets << 40) + width - n_new,
                    n_new,
                )
                packed = pack_records(
                    targets,
                    taken(records, indices[chunk])
                    | {"fresh": n_new.astype(smallest_int_dtype(width))},
                )
                yield packed | {
                    "around": pack_binary(
                        context, lengths_to_offsets(n_new)[find_run_offsets(targets)]
                    )
                }

    def compare_contexts(
        sources: WordFingerprints, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        source_windows = sliding_window_view(sources.content, width)
        for batch in coalesce_batches(batches, 1):
            records = unpack_records(batch, (*MATCH_FIELDS, "fresh"))
            doc_windows = sliding_window_view(unpack_binary(batch["around"])[0], width)
            indices, source_offsets = sources.locate(
                records["source_id"], records["origin"]
            )
            offsets = lengths_to_offsets(records.pop("fresh"))[indices + 1] - width
            mask = np.zeros(len(indices), bool)
            for start in range(0, len(indices), _COMPARISON_BATCH_SIZE):
                chunk = slice(start, start + _COMPARISON_BATCH_SIZE)
                mask[chunk] = similarity_fn(
                    doc_windows[offsets[chunk]], source_windows[source_offsets[chunk]]
                )
            yield taken(records, indices[mask])

    bounds = F.lit(task_offsets.astype(np.int32))
    block = assign_task(F.col("id"), n_blocks).cast("int")
    source_fingerprints = fingerprints.withColumn(
        "task", F.explode(F.sequence(bounds[block], bounds[block + 1] - 1))
    )
    doc_fingerprints = fingerprints.withColumn(
        "task", assign_task(F.col("id"), n_tasks).cast("int")
    )

    def filter_shard(shard_index: int) -> DataFrame:
        start = shard_index * n_tasks // n_passes
        end = (shard_index + 1) * n_tasks // n_passes
        shard = matches.select("task", "size", *MATCH_FIELDS).unionByName(
            doc_fingerprints, allowMissingColumns=True
        )
        shard = shard.filter(F.col("task").between(start, end - 1)).withColumn(
            "task", F.col("task") - start
        )
        contexts = map_with_fingerprints(
            shard,
            end - start,
            b"\1" * radius,
            pack_contexts,
            packed_schema(*MATCH_FIELDS, "fresh", "around"),
        )
        combined = contexts.unionByName(source_fingerprints, allowMissingColumns=True)
        return map_with_fingerprints(
            combined,
            int(task_offsets[-1]),
            b"\0" * radius,
            compare_contexts,
            _MATCH_SCHEMA,
        )

    return map(filter_shard, range(n_passes))


def filter_matches_by_pairs(
    matches: DataFrame, pairs: DataFrame, n_words: int
) -> DataFrame:
    """Unpack matches and keep those whose ``doc_id, source_id`` appears in ``pairs``."""
    return semi_join_records(matches, pairs, n_words, _MATCH_SCHEMA)


def semi_join_records(
    packed_records: DataFrame, ids: DataFrame, n_words: int, schema: str
) -> DataFrame:
    """Semi-join records packed by document task with ``ids``, returning one row per matching record."""
    fields = StructType.fromDDL(schema).names
    join_keys = ids.columns

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        key_chunks, lookup = [], None
        for batch in batches:
            n_keys = batch["size"].null_count
            key_chunks.append(
                reduce(
                    _hash_pairs,
                    (batch[f"wanted_{name}"][:n_keys].to_numpy() for name in join_keys),
                )
            )
            for packed in coalesce_batches([batch[n_keys:]]):
                lookup, records = (
                    np.concatenate(key_chunks) if lookup is None else lookup
                ), unpack_records(packed, fields)
                record_keys = reduce(
                    _hash_pairs, (records[name].astype(np.int64) for name in join_keys)
                )
                yield taken(
                    records, np.flatnonzero(pc.is_in(record_keys, pa.array(lookup)))
                )

    n_tasks = estimate_num_tasks(n_words)
    task = assign_task(F.col("doc_id"), n_tasks).cast("int").alias("task")
    key_rows = ids.select(
        task, *(F.col(name).alias(f"wanted_{name}") for name in join_keys)
    )
    combined = packed_records.select("task", "size", *fields).unionByName(
        key_rows, allowMissingColumns=True
    )
    n_partitions = math.ceil(n_tasks / _STREAM_GROUP_SIZE)
    combined = combined.repartitionById(n_partitions, F.col("task") % n_partitions)
    return map_batches(
        combined.sortWithinPartitions(F.isnotnull("size")), filter_partition, schema
    )


def pack_matches(matches: DataFrame, n_words: int) -> DataFrame:
    """Pack match rows by the task assigned to their document."""
    n_tasks = estimate_num_tasks(n_words)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, RECORDS_AT_ONCE):
            records = {name: batch[name].to_numpy() for name in MATCH_FIELDS}
            yield pack_records(assign_task(records["doc_id"], n_tasks), records)

    return map_batches(
        matches.withColumn("size", F.lit(1)),
        pack_partition,
        packed_schema(*MATCH_FIELDS),
    )


def _hash_pairs(ids: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
    return ids.astype(np.int64) * _PAIR_HASH_MULTIPLIER + other_ids.astype(np.int64)


def _keep_leading_matches(matches: Records) -> Records:
    """Drop matches that start one word after another match in both texts."""
    shifts = matches["origin"].astype(np.int64) - matches["start"]
    diagonals = _hash_pairs(
        _hash_pairs(matches["doc_id"], matches["source_id"]), shifts
    )
    order = argsort_hashes(
        _hash_pairs(diagonals, matches["start"].astype(np.int64) << _POSITION_BITS)
    )
    docs, sources, starts = (
        matches[name][order] for name in ("doc_id", "source_id", "start")
    )
    return taken(
        matches,
        order[
            find_run_offsets(
                docs, sources, shifts[order], starts - np.arange(len(order))
            )[:-1]
        ],
    )


def _loads(matches: DataFrame, n_blocks: int) -> tuple[np.ndarray, int]:
    """Return the match count per source block and the total size of the matches in bytes."""

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, RECORDS_AT_ONCE):
            ids, origins = unpack_records(batch, ("source_id", "origin")).values()
            loads = np.bincount(assign_task(ids, n_blocks))
            bytes_per_match = 2 * (ids.itemsize + origins.itemsize)
            yield {
                "block": np.arange(len(loads)),
                "load": loads,
                "bytes": loads * bytes_per_match,
            }

    counts = map_batches(
        matches.select("size", "source_id", "origin"),
        count_matches,
        "block int, load long, bytes long",
    )
    totals = np.zeros((n_blocks, 2), np.int64)
    for block, *sums in counts.groupBy("block").sum("load", "bytes").collect():
        totals[block] = sums
    return totals[:, 0], int(totals[:, 1].sum())


def map_with_fingerprints(
    df: DataFrame,
    n_tasks: int,
    padding: bytes,
    func: Callable[..., Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Load each task's fingerprint rows into memory, then stream its packed records through ``func``."""
    columns = [name for name in ("id", "marks", "high_marks") if name in df.columns]

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        texts, batches = [], iter(batches)
        for batch in batches:
            n_texts = batch["size"].null_count
            texts.append(batch.select(columns)[:n_texts])
            if n_texts < len(batch):
                yield from func(
                    WordFingerprints(pa.Table.from_batches(texts), padding),
                    chain([batch[n_texts:]], batches),
                )

    return map_batches(
        df.repartitionById(n_tasks, "task").sortWithinPartitions(F.isnull("id")),
        map_partition,
        schema,
    )


def gather_ranges(
    fingerprints: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the given ranges of ``fingerprints``. Adjacent ranges are merged into a single copy."""
    ends = starts + lengths
    runs = np.flatnonzero(np.append(starts, -1) != np.append(-1, ends))
    view = memoryview(fingerprints)
    run_starts = starts[runs[:-1]].tolist()
    run_ends = ends[runs[1:] - 1].tolist()
    return np.frombuffer(
        b"".join([view[start:end] for start, end in zip(run_starts, run_ends)]),
        fingerprints.dtype,
    )


def count_new_fingerprints(offsets: np.ndarray, width: int) -> np.ndarray:
    """Count the fingerprints in each window that the previous window does not cover. ``offsets`` must be ascending."""
    return np.diff(offsets, prepend=-width).clip(max=width)
