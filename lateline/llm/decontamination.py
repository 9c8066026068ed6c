"""Detect benchmark contamination in a corpus, including edited copies of benchmark items.

A copy may differ from its item by up to k word edits. By the pigeonhole principle, splitting the item into k + 1
pieces leaves at least one unchanged. Texts are therefore searched for exact pieces, and only the window around a hit
is verified with bit-parallel edit distance. A piece may be a common phrase shared by thousands of items, so windows
containing too few of the item's words are filtered out first. No match within the edit budget is missed.
"""

import logging
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline.llm.arrays import (
    lengths_to_offsets,
    count_by_row,
    expand_ranges,
    offsets_to_row_indices,
    find_row_indices,
    find_run_offsets,
    slice_by_size,
)
from lateline.llm.edit_distance import best_match
from lateline.llm.exact_phrases import PREFIX_BYTES, PhraseIndex
from lateline.llm.tasks import (
    MIB,
    save_intermediate,
    temp_column_name,
    sanitized_text,
    with_computed_columns,
)
from lateline.llm.words import Words, folded_words

MIN_CHARS = 20

_LOG = logging.getLogger(__name__)
_LEAKS_TYPE = (
    "array<struct<item_id long, distance int, item_words int, start int, end int>>"
)
_CANDIDATES_PER_BATCH = 1 << 16
_WORDS_PER_BATCH = 1 << 19


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 8,
    block_bytes: int = 16 * MIB,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column with the best match of each item (``item_id, text``) found in ``text``, sorted by item.

    Matching ignores case and punctuation, and allows ``floor(error_rate * n)`` edits for an item of n words. Each
    leak has ``item_id``, the edit ``distance``, ``item_words``, and ``start`` and ``end`` offsets in code points.
    Ties go to the first match. Items are deduplicated.

    Items shorter than ``min_words`` are matched exactly if their words total at least ``min_chars`` characters. In
    scripts without spaces they may match inside longer runs of letters, and the leak then spans those runs. Even
    shorter items, including null ones, would match by chance, so they are skipped and counted in a logged warning.

    The corpus is never shuffled. Items are broadcast in blocks of about ``block_bytes``, with one corpus pass per
    block. Each row is searched in full and independently, so duplicate rows are kept and other columns may be null.
    ``leaks`` is empty if the text is null or empty, or if there are no items. An existing ``leaks`` column is replaced.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_words at least 1"
        )
    if min_chars < PREFIX_BYTES:
        raise ValueError(f"min_chars must be at least {PREFIX_BYTES}")
    items = save_intermediate(
        items.select(
            F.col("item_id").cast("long"), sanitized_text().alias("text")
        ).distinct()
    )
    num_items, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_blocks = math.ceil((total_bytes or 0) / block_bytes)
    annotated_df = docs.withColumn("leaks", F.array().cast(_LEAKS_TYPE))
    num_skipped = num_items
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        index = PieceIndex(
            block["item_id"].to_pylist(),
            block["text"].combine_chunks(),
            error_rate,
            min_words,
            min_chars,
        )
        num_skipped -= index.searched_items
        annotated_df = _append_leaks(
            save_intermediate(annotated_df) if block_id else annotated_df, index
        )
    if num_skipped:
        _LOG.warning(
            "%d of %d benchmark items are too short to be searched for",
            num_skipped,
            num_items,
        )
    return annotated_df


def drop_leaks(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags with the same options, leaving the remaining rows unchanged."""
    annotated_df = find_leaks(
        docs.select(F.struct("*").alias("row"), "text"), items, **options
    )
    return annotated_df.filter(F.size("leaks") == 0).select("row.*")


def _append_leaks(docs: DataFrame, index: "PieceIndex") -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(index)
    temp_col = temp_column_name()
    annotated_df = with_computed_columns(
        docs,
        lambda texts: {temp_col: index_bc.value.search(texts)},
        f"{temp_col} {_LEAKS_TYPE}",
    )
    return annotated_df.withColumn(
        "leaks", F.sort_array(F.concat("leaks", temp_col))
    ).drop(temp_col)


class _ApproximateHashSet:
    """A single-hash Bloom filter with a false positive rate of at most ``1 / cells_per_hash``."""

    def __init__(self, hashes: np.ndarray, cells_per_hash: int):
        self._cells = np.zeros(1 << (len(hashes) * cells_per_hash).bit_length(), bool)
        self._cells[hashes & len(self._cells) - 1] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._cells[hashes & len(self._cells) - 1]


class PieceIndex:
    """A search index over benchmark items, storing their words and their pieces sorted by hash."""

    def __init__(
        self,
        ids: list[int | None],
        texts: pa.Array,
        error_rate: float,
        min_words: int,
        min_chars: int = MIN_CHARS,
    ):
        words = folded_words(texts)
        rate = Fraction(error_rate).limit_denominator()
        self._ids = ids
        self._words = words.hashes
        self._bounds = words.bounds
        self._lengths = np.diff(words.bounds)
        self._budgets = self._lengths * rate.numerator // rate.denominator

        piece_counts = (self._budgets + 1) * (self._lengths >= min_words)
        item = np.repeat(np.arange(len(ids)), piece_counts)
        piece_idx = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        offsets, ends = (
            self._lengths[item] * split // piece_counts[item]
            for split in (piece_idx, piece_idx + 1)
        )
        self._piece_sizes = np.unique(ends - offsets).tolist()
        hashes = np.zeros(len(item), np.int64)
        for size in self._piece_sizes:
            hashes = np.where(
                ends - offsets == size,
                words.grams(size)[words.bounds[item] + offsets],
                hashes,
            )

        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item[order]
        self._offsets = offsets[order]
        self._known_pieces = _ApproximateHashSet(hashes, cells_per_hash=16)
        self._words_by_item = _ApproximateHashSet(
            words.hashes + offsets_to_row_indices(words.bounds), cells_per_hash=4
        )

        char_counts = np.diff(
            lengths_to_offsets(
                pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
            )[words.bounds]
        )
        short_items = np.flatnonzero(
            (self._lengths < min_words) & (char_counts >= min_chars)
        ).tolist()
        item_codes = {
            item: words.codes[words.bounds[item] : words.bounds[item + 1]]
            for item in short_items
        }
        self._phrases = PhraseIndex(
            {
                item: words.vocabulary.take(codes).to_pylist()
                for item, codes in item_codes.items()
            }
        )
        self.searched_items = np.count_nonzero(piece_counts) + len(short_items)

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaks found in each text."""
        words, best = folded_words(texts), {}
        for row, item, low, high in self._windows(words):
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            budget = (
                best[row, item][1] - 1 if (row, item) in best else self._budgets[item]
            )
            if budget >= 0 and (
                match := best_match(pattern, words.hashes[low:high].tolist(), budget)
            ):
                distance, start, end = match
                best[row, item] = (
                    self._ids[item],
                    distance,
                    len(pattern),
                    *words.span(low + start, low + end),
                )
        for row, item, low, high in self._phrases.search(words):
            best.setdefault(
                (row, item),
                (self._ids[item], 0, int(self._lengths[item]), *words.span(low, high)),
            )
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, _), leak in best.items():
            leaks[row].append(leak)
        return leaks

    def _windows(self, words: Words) -> list[list[int]]:
        """Return the ``[row, item, low, high]`` word windows around hits, merging overlaps for each row and item."""
        windows: list[list[int]] = []
        for row, item, low, high in sorted(set(self._hits(words))):
            if windows and windows[-1][:2] == [row, item] and low <= windows[-1][3]:
                windows[-1][3] = high
            else:
                windows.append([row, item, low, high])
        return windows

    def _hits(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidates that share enough words with their item. Each edit removes at most one shared word."""
        for candidates in self._candidates(words):
            _, items, low, high = candidates
            widths = high - low
            min_overlap = self._lengths[items] - self._budgets[items]
            for chunk in slice_by_size(widths, _WORDS_PER_BATCH):
                keys = words.hashes[
                    expand_ranges(low[chunk], widths[chunk])
                ] + np.repeat(items[chunk], widths[chunk])
                overlap = count_by_row(
                    lengths_to_offsets(widths[chunk]),
                    self._words_by_item.may_hold(keys),
                )
                yield from zip(
                    *candidates[:, chunk][:, overlap >= min_overlap[chunk]].tolist()
                )

    def _candidates(self, words: Words) -> Iterator[np.ndarray]:
        """Yield bounded batches of windows around exact piece matches, as 4 x n arrays of ``row, item, low, high``."""
        for size in self._piece_sizes:
            ngrams = words.grams(size)
            positions = np.flatnonzero(self._known_pieces.may_hold(ngrams))
            starts, ends = (
                np.searchsorted(self._hashes, ngrams[positions], side)
                for side in ("left", "right")
            )
            for chunk in slice_by_size(ends - starts, _CANDIDATES_PER_BATCH):
                counts = ends[chunk] - starts[chunk]
                yield self._surroundings(
                    words,
                    expand_ranges(starts[chunk], counts),
                    np.repeat(positions[chunk], counts),
                )

    def _surroundings(
        self, words: Words, pieces: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        items = self._items[pieces]
        rows = find_row_indices(words.bounds, positions)
        starts = positions - self._offsets[pieces]
        low = np.maximum(starts - self._budgets[items], words.bounds[rows])
        high = np.minimum(
            starts + self._lengths[items] + self._budgets[items], words.bounds[rows + 1]
        )
        windows = np.stack([rows, items, low, high])
        windows = windows[:, np.lexsort(windows)]
        return windows[:, find_run_offsets(*windows)[:-1]]
