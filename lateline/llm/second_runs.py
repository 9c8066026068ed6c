"""Find documents that share a passage around a frequent seed, without an all-pairs comparison.

A shared passage starts and ends with an n-gram that occurs in both texts. The most frequent n-grams around a seed
cannot form both endpoints as long as they span less than a passage's length. The rarer endpoint must therefore be
among the remaining n-grams of both texts, so only those serve as join keys. Texts that share no more than a line are
never paired, however many there are.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.llm.arrays import (
    lengths_to_offsets,
    distinct,
    pack_binary,
    expand_ranges,
    find_run_offsets,
    slice_by_size,
    unpack_binary,
)
from lateline.llm.cells import (
    Records,
    pack_records,
    packed_schema,
    coalesce_batches,
    unpack_records,
    assign_hash_bucket,
    taken,
    assign_task,
    estimate_num_tasks,
    estimate_shuffle_passes,
)
from lateline.llm.neighbourhoods import (
    WordFingerprints,
    map_with_fingerprints,
    count_new_fingerprints,
    gather_ranges,
)
from lateline.llm.surroundings import NGRAM_SIZE, may_align, hash_window_ngrams
from lateline.llm.tasks import Columns, map_batches

_USES_PER_BLOCK = 1 << 16
_WINDOWS_PER_GROUP = 1 << 16
_WINDOWS_PER_INDEX = 1 << 12
_SHUFFLE_BATCH_WINDOWS = 1 << 15
_WINDOWS_PER_BATCH = 1 << 9
_PAIRS_PER_BATCH = 1 << 16
_COUNTER_BITS = 20
_LOW_32_BITS_MASK = 0xFFFFFFFF
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_OCCURRENCE_FIELDS = ("seed", "doc_id", "start", "asks")
_BLOCK_COUNT_FIELDS = {"asking_blocks": "askers", "holding_blocks": "uses"}
_CONTEXT_FIELDS = (*_OCCURRENCE_FIELDS, *_BLOCK_COUNT_FIELDS, "leads", "rest", "fresh")
_SHUFFLE_FIELDS = ("tile", "doc_id", "start", "asks", "leads")


def attach_context_fingerprints(
    uses: DataFrame, marks: DataFrame, n_words: int, reach: int
) -> DataFrame:
    """Return packed seed occurrences with the word fingerprints of their context windows.

    ``uses`` comes from ``find_rarest_seed_occurrences``. In the output, ``around`` holds the fingerprints, stored
    once where windows overlap, and ``windows`` is the window count after replication to tiles. ``leads`` flags
    occurrences with no matching occurrence one word earlier.

    Fingerprints are two bytes here: in tables, where every other word is a pipe, one byte would make many n-grams
    collide.
    """
    n_tasks = estimate_num_tasks(n_words)
    block_size = _USES_PER_BLOCK

    def extract_contexts(
        fingerprints: WordFingerprints, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for batch in coalesce_batches(batches):
            occurrences = unpack_records(
                batch, (*_OCCURRENCE_FIELDS, *_BLOCK_COUNT_FIELDS.values())
            )
            for block_field, count_field in _BLOCK_COUNT_FIELDS.items():
                occurrences[block_field] = (
                    -(-occurrences.pop(count_field) // block_size)
                ).astype(np.int32)
            indices, window_starts = fingerprints.locate(
                occurrences["doc_id"], occurrences["start"]
            )
            order = np.argsort(window_starts)
            occurrences, window_starts = (
                taken(occurrences, indices[order]),
                window_starts[order],
            )
            occurrences["rest"] = (
                fingerprints.words_from(window_starts).clip(max=reach).astype(np.int32)
            )
            occurrences["leads"] = np.zeros(len(window_starts), np.int8)
            for side_rows in (
                np.flatnonzero(occurrences["asks"] == is_query) for is_query in (0, 1)
            ):
                occurrences["leads"][
                    side_rows[
                        find_run_offsets(
                            occurrences["seed"][side_rows],
                            window_starts[side_rows] - np.arange(len(side_rows)),
                        )[:-1]
                    ]
                ] = 1
            for chunk in _iter_chunks(
                np.arange(len(window_starts)), _SHUFFLE_BATCH_WINDOWS
            ):
                new_counts = count_new_fingerprints(window_starts[chunk], 2 * reach)
                records = taken(occurrences, chunk) | {
                    "fresh": new_counts.astype(np.int32)
                }
                context = gather_ranges(
                    fingerprints.content,
                    window_starts[chunk] + 2 * reach - new_counts,
                    new_counts,
                ).tobytes()
                packed = pack_records(np.zeros(len(chunk), np.int64), records)
                yield packed | {
                    "around": [context],
                    "windows": [_replication_factors(records).sum()],
                }

    combined_df = uses.unionByName(
        marks.withColumn("task", assign_task(F.col("id"), n_tasks).cast("int")),
        allowMissingColumns=True,
    )
    return map_with_fingerprints(
        combined_df,
        n_tasks,
        bytes(reach),
        extract_contexts,
        f"{packed_schema(*_CONTEXT_FIELDS, 'around')}, windows long",
    )


def find_candidate_pairs(
    contexts_df: DataFrame, n_words: int, equal_words: int, edits: int
) -> Iterator[DataFrame]:
    """Find ``doc_id, source_id`` pairs where a query occurrence may align with an earlier source of the same seed.

    ``contexts_df`` comes from ``attach_context_fingerprints``, with ``asks`` flagging the query side. Each seed's
    occurrences are hashed into blocks, and each pair of a query block and a source block forms a tile. Tiles are
    partitioned into groups of bounded size. Each returned DataFrame is one shuffle pass over a subset of the seeds.
    """
    reach = equal_words + edits
    n_windows = contexts_df.agg(F.sum("windows")).first()[0] or 0
    n_passes = estimate_shuffle_passes(n_windows * 4 * reach, n_words)
    n_groups = max(1, math.ceil(n_windows / n_passes / _WINDOWS_PER_GROUP))

    def find_group_pairs(group: pa.Table) -> Columns:
        tiles, doc_ids, starts, *flags = unpack_records(group, _SHUFFLE_FIELDS).values()
        is_query, is_run_start = (flag.view(bool) for flag in flags)
        windows = unpack_binary(group["window"], np.uint16)[0].reshape(len(doc_ids), -1)
        occurrence_keys = (tiles + doc_ids) * _HASH_MULTIPLIER + starts
        on_both_sides = np.logical_and(
            *(
                pc.is_in(occurrence_keys, pa.array(occurrence_keys[side_mask]))
                for side_mask in (is_query, ~is_query)
            )
        )
        (unique_ids, ranks), matches = np.unique(doc_ids, return_inverse=True), [
            np.zeros(0, np.int64)
        ]
        for query_rows, source_rows in _batch_pairs(
            _join_windows_in_tiles(
                windows,
                tiles,
                is_query,
                is_run_start,
                on_both_sides,
                ranks,
                equal_words,
            )
        ):
            is_candidate = may_align(
                windows.take(query_rows, 0),
                windows.take(source_rows, 0),
                equal_words,
                edits,
            )
            matches.append(
                distinct(
                    ranks[query_rows[is_candidate]] << 32
                    | ranks[source_rows[is_candidate]]
                )
            )
        pairs = distinct(np.concatenate(matches))
        return {
            "doc_id": unique_ids[pairs >> 32],
            "source_id": unique_ids[pairs & _LOW_32_BITS_MASK],
        }

    def build_shuffle_pass(pass_index: int) -> DataFrame:
        def partition_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in coalesce_batches(batches, 1):
                records = unpack_records(batch, _CONTEXT_FIELDS)
                records["low"] = (
                    lengths_to_offsets(records.pop("fresh"))[1:] - 2 * reach
                )
                records = taken(
                    records,
                    np.flatnonzero(
                        assign_hash_bucket(records["seed"], n_passes) == pass_index
                    ),
                )
                content = unpack_binary(batch["around"], np.uint16)[0]
                for chunk in slice_by_size(
                    _replication_factors(records), _SHUFFLE_BATCH_WINDOWS
                ):
                    yield _pack_by_group(
                        _replicate_to_tiles(taken(records, chunk)),
                        content,
                        reach,
                        n_groups,
                    )

        partitioned_df = map_batches(
            contexts_df, partition_windows, packed_schema(*_SHUFFLE_FIELDS, "window")
        ).repartitionById(n_groups, "task")
        return map_batches(
            partitioned_df,
            lambda batches: map(find_group_pairs, coalesce_batches(batches)),
            "doc_id long, source_id long",
        )

    return map(build_shuffle_pass, range(n_passes))


def _join_windows_in_tiles(
    windows: np.ndarray,
    tiles: np.ndarray,
    asks: np.ndarray,
    is_run_start: np.ndarray,
    on_both_sides: np.ndarray,
    ranks: np.ndarray,
    equal_words: int,
) -> Iterator[np.ndarray]:
    """Yield matching windows as two-row arrays of query and source indices.

    Each index covers only a few tiles, which keeps hash collisions in its n-gram counters rare.
    """
    order = np.argsort(tiles, kind="stable")
    offsets = find_run_offsets(tiles[order])
    for chunk in slice_by_size(np.diff(offsets), _WINDOWS_PER_INDEX):
        rows = order[offsets[chunk.start] : offsets[chunk.stop]]
        chunk_tiles = tiles[rows]
        query_mask = asks[rows]
        run_start_mask = is_run_start[rows]
        index = _RareNgramIndex(
            windows.take(rows, 0),
            chunk_tiles,
            query_mask,
            equal_words,
            on_both_sides[rows],
        )
        # When the seed repeats consecutively in both texts, one match per alignment diagonal is enough.
        for queries, sources in (
            (run_start_mask, True),
            (~run_start_mask, run_start_mask),
        ):
            queries = np.flatnonzero(query_mask & queries)
            sources = np.flatnonzero(
                ~query_mask
                & sources
                & np.isin(chunk_tiles, distinct(chunk_tiles[queries]))
            )
            yield from (
                rows[np.array(pairs)]
                for pairs in index.meetings(queries, sources, ranks[rows])
            )


def _batch_pairs(pairs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for chunk in pairs:
        buffer.append(chunk)
        if sum(buffered.shape[1] for buffered in buffer) >= _PAIRS_PER_BATCH // 4:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def _replication_factors(uses: Records) -> np.ndarray:
    """Return the number of tiles for each occurrence: one per block on the other side of the join."""
    return np.where(uses["asks"], uses["holding_blocks"], uses["asking_blocks"])


def _replicate_to_tiles(uses: Records) -> Records:
    replica_counts = _replication_factors(uses)
    uses = taken(uses, np.repeat(np.arange(len(replica_counts)), replica_counts))
    other_block = expand_ranges(np.zeros_like(replica_counts), replica_counts)
    hashes = (
        uses["doc_id"] * _HASH_MULTIPLIER + uses["start"]
    ) * _HASH_MULTIPLIER >> 32
    own_block = assign_hash_bucket(
        hashes, np.where(uses["asks"], uses["asking_blocks"], uses["holding_blocks"])
    )
    block_pair_keys = np.where(
        uses["asks"],
        own_block * _HASH_MULTIPLIER + other_block,
        other_block * _HASH_MULTIPLIER + own_block,
    )
    return uses | {"tile": (uses["seed"] + block_pair_keys) * _HASH_MULTIPLIER}


def _pack_by_group(
    uses: Records, content: np.ndarray, reach: int, n_groups: int
) -> Columns:
    """Pack occurrences and their context windows into one row per group of tiles."""
    uses = taken(uses, np.argsort(uses["tile"].view(np.uint64)))
    windows = sliding_window_view(content, 2 * reach)[uses["low"]]
    group_ids = assign_hash_bucket(uses["tile"] >> 32, n_groups)
    # Pad query and source windows differently so that positions outside the text do not match.
    padded_rows = np.flatnonzero(
        uses["asks"] & (np.minimum(uses["start"], uses["rest"]) < reach)
    )
    offsets = np.arange(-reach, reach, dtype=np.int32)
    windows[padded_rows] |= (offsets < -uses["start"][padded_rows, None]) | (
        offsets >= uses["rest"][padded_rows, None]
    )
    packed = pack_records(group_ids, {name: uses[name] for name in _SHUFFLE_FIELDS})
    return packed | {
        "window": pack_binary(windows, find_run_offsets(group_ids) * 2 * reach)
    }


def _iter_chunks(
    rows: np.ndarray, size: int = _WINDOWS_PER_BATCH
) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _counter_indices(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32 - _COUNTER_BITS).astype(np.intp)


class _RareNgramIndex:
    """Index for joining windows within a tile on their rare n-grams.

    Approximate counts are sufficient because no ordering of the n-grams causes a pair to be missed.
    """

    def __init__(
        self,
        windows: np.ndarray,
        tiles: np.ndarray,
        asks: np.ndarray,
        equal_words: int,
        on_both_sides: np.ndarray | bool = False,
    ):
        # A window on both sides of the join matches itself once per n-gram.
        self._with_itself = np.broadcast_to(on_both_sides, len(windows)).astype(
            np.float32
        )
        self._windows = windows
        self._tiles = tiles
        self._apart = max(0, equal_words - NGRAM_SIZE)
        counts = np.zeros((2, 1 << _COUNTER_BITS), np.uint32)
        for side_counts, side_mask in zip(counts, (asks, ~asks)):
            for chunk in _iter_chunks(np.flatnonzero(side_mask)):
                np.add.at(
                    side_counts,
                    _counter_indices(self._keys(chunk)).ravel(),
                    np.uint32(1),
                )
        self._meetings = np.multiply(*counts, dtype=np.float32)

    def meetings(
        self, query_rows: np.ndarray, source_rows: np.ndarray, ranks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query and source row pairs that share a rare n-gram, where the source has a lower rank."""
        if not len(query_rows) or not len(source_rows):
            return
        index = np.concatenate(
            [self._entries(chunk) for chunk in _iter_chunks(query_rows)]
        )
        index.sort()
        key_filter = np.zeros(1 << _COUNTER_BITS, bool)
        key_filter[index >> 32 & len(key_filter) - 1] = True
        for chunk in _iter_chunks(source_rows, 2 * _WINDOWS_PER_INDEX):
            entries = np.concatenate(
                [self._entries(rows, key_filter) for rows in _iter_chunks(chunk)]
            )
            starts = np.searchsorted(index, entries & ~_LOW_32_BITS_MASK)
            hits = np.flatnonzero(
                index.take(starts, mode="clip") >> 32 == entries >> 32
            )
            hits = hits[np.argsort(entries[hits] & _LOW_32_BITS_MASK)]
            matched_sources = entries[hits] & _LOW_32_BITS_MASK
            starts = starts[hits]
            counts = np.searchsorted(index, entries[hits] | _LOW_32_BITS_MASK) - starts
            for batch in slice_by_size(counts, _PAIRS_PER_BATCH):
                queries = (
                    index[expand_ranges(starts[batch], counts[batch])]
                    & _LOW_32_BITS_MASK
                )
                sources = np.repeat(matched_sources[batch], counts[batch])
                is_valid = (ranks[sources] < ranks[queries]) & (
                    self._tiles[queries] == self._tiles[sources]
                )
                pairs = distinct(queries[is_valid] << 32 | sources[is_valid])
                yield pairs >> 32, pairs & _LOW_32_BITS_MASK

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        return hash_window_ngrams(self._windows[rows]) ^ self._tiles[rows, None].astype(
            np.uint32
        )

    def _entries(
        self, rows: np.ndarray, key_filter: np.ndarray | None = None
    ) -> np.ndarray:
        """Return packed (key, row) entries for n-grams infrequent enough to be a passage's rarer endpoint.

        ``key_filter`` is a bitmap, indexed by the low bits of a key, used to skip keys that cannot match.
        """
        keys = self._keys(rows)
        counts = self._meetings.take(_counter_indices(keys), mode="wrap")
        end_counts = counts[:, self._apart :]
        max_start_counts = np.maximum.accumulate(
            counts[:, : end_counts.shape[1]], axis=1
        )
        cutoffs = np.minimum(max_start_counts, end_counts).max(
            axis=1, keepdims=True, initial=0
        )
        positions = np.flatnonzero(
            (counts > self._with_itself[rows, None]) & (counts <= cutoffs)
        )
        if key_filter is not None:
            positions = positions[
                key_filter.take(keys.ravel()[positions] & len(key_filter) - 1)
            ]
        return distinct(
            keys.ravel()[positions].astype(np.int64) << 32
            | rows[positions // keys.shape[1]]
        )
