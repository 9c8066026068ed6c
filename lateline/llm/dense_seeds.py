"""Find matches with earlier documents, using every word trigram as a seed.

There is one seed per word, so seeds are never materialized as individual rows. They are packed and shuffled into
buckets of bounded size, a subset of the buckets per pass, and only their matches are stored.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.llm.arrays import (
    is_in_range,
    expand_ranges,
    offsets_to_row_indices,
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
    compute_in_chunks,
    unpack_records,
    assign_hash_bucket,
    taken,
    assign_task,
    estimate_num_tasks,
    estimate_shuffle_passes,
    smallest_int_dtype,
)
from lateline.llm.first_holders import FIRST_OCCURRENCE_FIELDS, aggregate_seeds
from lateline.llm.further_holders import RARE_SEED_THRESHOLD
from lateline.llm.neighbourhoods import MATCH_FIELDS
from lateline.llm.surroundings import NGRAM_SIZE
from lateline.llm.tasks import Columns, SaveFn, map_batches

_SEED_FIELDS = ("seed", "doc_id", "start", "open_before", "open_words")
_MATCHED_FIELDS = tuple(dict.fromkeys(_SEED_FIELDS + FIRST_OCCURRENCE_FIELDS))
_SAMPLING_MODULUS = 1024
_CROWDED_USES = RECORDS_AT_ONCE // 4
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def sample_seeds(
    words: np.ndarray, row_offsets: np.ndarray, doc_ids: np.ndarray
) -> pa.Array:
    """Sample a few seeds from each text. The sample is only used to detect skew and does not affect the matches."""
    counts = -(-np.diff(row_offsets) // _SAMPLING_MODULUS)
    rows = np.repeat(np.arange(len(counts)), counts)
    block_ids = expand_ranges(np.zeros_like(counts), counts)
    sample_offsets = assign_hash_bucket(
        _hash_ngrams([doc_ids[rows], block_ids]), _SAMPLING_MODULUS
    )
    positions = row_offsets[rows] + block_ids * _SAMPLING_MODULUS + sample_offsets
    positions = positions[positions + NGRAM_SIZE <= row_offsets[rows + 1]]
    seeds = _hash_ngrams([words[positions + offset] for offset in range(NGRAM_SIZE)])
    return pa.ListArray.from_arrays(np.searchsorted(positions, row_offsets), seeds)


def find_dense_matches(
    texts: DataFrame, n_words: int, min_words: int, save: SaveFn
) -> DataFrame:
    """Return the seeds that also occur in an earlier document, packed by the task assigned to their ``doc_id``.

    ``texts`` has ``doc_id, n_words``, hashed ``words``, a ``sample`` of seeds and the ranges of ``known`` passages.
    A seed outside those ranges is uncovered. ``open_before`` counts the uncovered words before it, and ``open_words``
    those from its position onward.

    An uncovered seed's match with its first occurrence has all fields. If the seed is rare, its matches with other
    earlier documents have only ``MATCH_FIELDS``. A frequent, covered seed has only ``seed, uses, doc_id, start``.
    """
    stats = texts.agg(F.min("doc_id"), F.max("doc_id"), F.max("n_words")).first()
    *id_range, max_words = (value or 0 for value in stats)
    dtypes = dict(
        zip(
            _SEED_FIELDS,
            (
                np.dtype(np.int64),
                smallest_int_dtype(*id_range),
                smallest_int_dtype(max_words),
                *[smallest_int_dtype(min_words + 1)] * 2,
            ),
        )
    )
    num_tasks = estimate_num_tasks(n_words)
    num_passes = estimate_shuffle_passes(
        n_words * sum(dtype.itemsize for dtype in dtypes.values()), n_words
    )
    num_buckets = math.ceil(num_tasks / num_passes)
    words_df = texts.select("doc_id", "words", "known")

    def extract_batch_seeds(
        batch: pa.RecordBatch, seed_filter: Callable[[np.ndarray], np.ndarray]
    ) -> Records:
        return compute_in_chunks(
            batch,
            "words",
            lambda chunk: _extract_seeds(chunk, seed_filter, dtypes, min_words),
        )

    skewed = _find_skewed_seeds(texts, extract_batch_seeds)

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for bucket in coalesce_batches(batches):
            for matches in _generate_matches(
                _find_later_occurrences(unpack_records(bucket, _SEED_FIELDS), skewed)
            ):
                yield pack_records(
                    assign_task(matches["doc_id"], num_tasks), matches, _MATCHED_FIELDS
                )

    def run_pass(pass_index: int) -> DataFrame:
        def partition_seeds(batch: pa.RecordBatch) -> Columns:
            records = extract_batch_seeds(
                batch,
                lambda seeds: assign_hash_bucket(seeds >> 32, num_passes) == pass_index,
            )
            salt = np.isin(records["seed"], skewed["seed"]) * (
                records["doc_id"].astype(np.int64) + records["start"]
            )
            return pack_records(
                assign_hash_bucket(
                    records["seed"] + salt * _HASH_MULTIPLIER, num_buckets
                ),
                records,
            )

        shuffled_df = map_batches(
            words_df, partial(map, partition_seeds), packed_schema(*_SEED_FIELDS)
        ).repartitionById(num_buckets, "task")
        return save(
            map_batches(shuffled_df, match_partition, packed_schema(*_MATCHED_FIELDS))
        )

    return reduce(DataFrame.union, map(run_pass, range(num_passes)))


def _hash_ngrams(words: list[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, where ``words[i]`` holds the i-th word of every n-gram."""
    seeds = np.zeros(len(words[0]), np.int64)
    for word_hashes in words:
        seeds += word_hashes
        seeds *= _HASH_MULTIPLIER
        seeds ^= (seeds.view(np.uint64) >> 32).view(np.int64)
    return seeds


def _extract_seeds(
    batch: pa.RecordBatch,
    seed_filter: Callable[[np.ndarray], np.ndarray],
    dtypes: dict,
    min_words: int,
) -> Records:
    """Extract the seeds that pass ``seed_filter``. Uncovered word counts are capped at ``min_words + 1``."""
    words, row_offsets = unpack_binary(batch["words"], np.int32)
    num_ngrams = max(0, len(words) - NGRAM_SIZE + 1)
    seeds = _hash_ngrams(
        [words[offset : offset + num_ngrams] for offset in range(NGRAM_SIZE)]
    )
    is_selected = seed_filter(seeds)
    cross_doc_positions = (row_offsets[:, None] - np.arange(1, NGRAM_SIZE)).ravel()
    is_selected[
        cross_doc_positions[
            (cross_doc_positions >= 0) & (cross_doc_positions < num_ngrams)
        ]
    ] = False
    positions = np.flatnonzero(is_selected)
    rows = offsets_to_row_indices(np.searchsorted(positions, row_offsets))
    known_ranges, known_offsets = unpack_binary(batch["known"], np.int32)
    known_ranges = known_ranges + row_offsets[offsets_to_row_indices(known_offsets)]
    is_uncovered = ~is_in_range(
        len(positions), *np.searchsorted(positions, known_ranges).reshape(-1, 2).T
    )
    edges = np.union1d(row_offsets, known_ranges)
    segments = offsets_to_row_indices(np.searchsorted(positions, edges))
    uncovered_counts = (
        is_uncovered * count.clip(max=min_words + 1)
        for count in (positions - edges[segments], edges[segments + 1] - positions)
    )
    fields = (
        seeds[positions],
        batch["doc_id"].to_numpy()[rows],
        positions - row_offsets[rows],
        *uncovered_counts,
    )
    return {
        name: values.astype(dtypes[name], copy=False)
        for name, values in zip(_SEED_FIELDS, fields)
    }


def _find_skewed_seeds(
    texts: DataFrame, extract_batch_seeds: Callable[[pa.RecordBatch, Callable], Records]
) -> Records:
    """Return the count and first occurrence of seeds too frequent for one bucket. There are at most four per bucket."""
    counts_df = texts.select(F.explode("sample").alias("seed")).groupBy("seed").count()
    skewed = [
        row.seed
        for row in counts_df.filter(
            F.col("count") * _SAMPLING_MODULUS >= _CROWDED_USES
        ).collect()
    ]
    if not skewed:
        return dict.fromkeys(FIRST_OCCURRENCE_FIELDS, np.zeros(0, np.int64))

    def aggregate_batch(batch: pa.RecordBatch) -> Columns:
        records = extract_batch_seeds(batch, lambda seeds: np.isin(seeds, skewed))
        return aggregate_seeds(taken(records, np.argsort(records["seed"])))

    schema = ", ".join(f"{name} long" for name in FIRST_OCCURRENCE_FIELDS)
    partials_df = map_batches(
        texts.select("doc_id", "words", "known"), partial(map, aggregate_batch), schema
    )
    totals_df = partials_df.groupBy("seed").agg(
        F.sum("uses").alias("uses"), F.min(F.struct("source_id", "origin")).alias("at")
    )
    return dict(
        zip(
            FIRST_OCCURRENCE_FIELDS,
            np.array(
                sorted(totals_df.select("seed", "uses", "at.*").collect()), np.int64
            ).T,
        )
    )


def _find_later_occurrences(seeds: Records, skewed: Records) -> Records:
    """Return a bucket's occurrences after each seed's first document, joined to the first occurrence, in seed order."""
    order = argsort_hashes(seeds["seed"])
    sorted_hashes = seeds["seed"][order]
    is_duplicate = np.pad(sorted_hashes[1:] == sorted_hashes[:-1], 1)
    seeds = taken(
        seeds,
        order[
            is_duplicate[1:]
            | is_duplicate[:-1]
            | np.isin(sorted_hashes, skewed["seed"])
        ],
    )
    seed_stats = aggregate_seeds(seeds)
    groups = np.repeat(np.arange(len(seed_stats["seed"])), seed_stats["uses"])
    skewed_indices = np.flatnonzero(np.isin(seed_stats["seed"], skewed["seed"]))
    for name, values in taken(
        skewed, np.searchsorted(skewed["seed"], seed_stats["seed"][skewed_indices])
    ).items():
        seed_stats[name][skewed_indices] = values
    later_indices = np.flatnonzero(seeds["doc_id"] > seed_stats["source_id"][groups])
    return taken(seeds, later_indices) | taken(seed_stats, groups[later_indices])


def _generate_matches(occurrences: Records) -> Iterator[Records]:
    is_uncovered = occurrences["open_words"] > 0
    is_rare = occurrences["uses"] <= RARE_SEED_THRESHOLD
    # Rare seeds are not looked up again, so zero their hashes to improve compression.
    yield taken(
        occurrences | {"seed": occurrences["seed"] * ~is_rare},
        np.flatnonzero(is_uncovered),
    )
    covered_frequent_indices = np.flatnonzero(~is_uncovered & ~is_rare)
    yield taken(
        {name: occurrences[name] for name in ("seed", "uses", "doc_id", "start")},
        covered_frequent_indices,
    )

    doc_ids = occurrences["doc_id"]
    starts = occurrences["start"]
    group_offsets = find_run_offsets(occurrences["seed"])
    probe_indices = np.flatnonzero(is_uncovered & is_rare & (occurrences["uses"] > 2))
    groups = offsets_to_row_indices(group_offsets)[probe_indices]
    group_sizes = np.diff(group_offsets)[groups]
    for chunk in slice_by_size(group_sizes, RECORDS_AT_ONCE):
        left = np.repeat(probe_indices[chunk], group_sizes[chunk])
        right = expand_ranges(group_offsets[groups[chunk]], group_sizes[chunk])
        pairs = dict(
            zip(
                MATCH_FIELDS,
                (doc_ids[left], starts[left], doc_ids[right], starts[right]),
            )
        )
        yield taken(pairs, np.flatnonzero(pairs["source_id"] < pairs["doc_id"]))
