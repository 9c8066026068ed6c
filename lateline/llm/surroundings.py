"""Vectorized comparison of match context windows. Each is a row of word hashes, with the match starting at its center."""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lateline.llm.chaining import BASE_EDIT_BUDGET

NGRAM_SIZE = 3

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SORT_BATCH_SIZE = 256
_ALIGNMENT_BATCH_SIZE = 2048
_MASK_BITS = 63
_PADDING_VALUE = 2
# Gaps of a few edits each can only exceed a low edit rate if there are several, separated by matching runs.
_MIN_SHARED_RUNS = 3


def hash_window_ngrams(windows: np.ndarray) -> np.ndarray:
    """Hash every n-gram of each window to an even 32-bit integer."""
    word_hashes = windows.ravel().astype(np.uint32)
    keys = word_hashes * _HASH_MULTIPLIER
    for offset in range(1, NGRAM_SIZE):
        keys[:-offset] += word_hashes[offset:]
        keys *= _HASH_MULTIPLIER
    keys <<= 1
    return keys.reshape(windows.shape)[:, : 1 - NGRAM_SIZE]


def share_runs(
    one: np.ndarray, other: np.ndarray, equal_words: int, edits: int
) -> np.ndarray:
    """Check whether each window pair shares enough n-grams to match ``equal_words`` words within ``edits`` edits.

    Edits split the matching words into runs, and all but the last two words of each run start a shared n-gram.
    """
    min_shared = equal_words - (NGRAM_SIZE - 1) * (edits + 1)
    shared_counts = np.zeros(len(one), np.int64)
    width = 2 * (one.shape[1] - NGRAM_SIZE + 1)
    buffer = np.empty((min(len(one), _ALIGNMENT_BATCH_SIZE), width), np.uint32)
    for start in range(0, len(one), _ALIGNMENT_BATCH_SIZE):
        batch = slice(start, start + _ALIGNMENT_BATCH_SIZE)
        keys = buffer[: len(one) - start]
        # Pair an n-gram's occurrences outward from the boundary between the two windows' copies in the sorted keys.
        boundaries = np.concatenate(list(_sort_ngrams(one[batch], other[batch], keys)))
        flat_keys = keys.ravel()
        for step in range(min_shared):
            boundaries = boundaries[
                (boundaries % width >= step) & (boundaries % width + step + 1 < width)
            ]
            boundaries = boundaries[
                flat_keys[boundaries - step] ^ flat_keys[boundaries + step + 1] == 1
            ]
            if not len(boundaries):
                break
            shared_counts[batch] += np.bincount(
                boundaries // width, minlength=len(keys)
            )
    return shared_counts >= min_shared


def may_align(
    one: np.ndarray, other: np.ndarray, equal_words: int, edits: int
) -> np.ndarray:
    """Check whether a passage through each window pair's match may have ``equal_words`` matches within ``edits`` edits.

    A passage starts and ends with a shared n-gram. It may have any number of edits if they occur in small gaps between
    several shared runs. Such a passage also passes if it has enough matching words or extends beyond the window.
    """
    passed = np.zeros(len(one), bool)
    radius = equal_words + edits
    candidates = np.arange(len(one))
    use_prefilters = (
        BASE_EDIT_BUDGET < edits <= _MASK_BITS // 2 and radius <= np.iinfo(np.int8).max
    )
    if use_prefilters:
        candidates = _filter_in_batches(
            partial(_have_separated_ngrams, edits=edits),
            one,
            other,
            candidates,
            2 * _SORT_BATCH_SIZE,
        )
    candidates = _filter_in_batches(
        partial(share_runs, equal_words=equal_words, edits=edits),
        one,
        other,
        candidates,
        _ALIGNMENT_BATCH_SIZE,
    )
    if use_prefilters:
        candidates = _filter_in_batches(
            partial(_passes_lcs_bound, edits=edits),
            one,
            other,
            candidates,
            _ALIGNMENT_BATCH_SIZE,
        )
    for start in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
        batch = candidates[start : start + _ALIGNMENT_BATCH_SIZE]
        here = one[batch].T.copy()
        there = other[batch].T.copy()
        is_shared = _find_shared_ngrams(here, there, edits)
        span = len(here) - is_shared.argmax(axis=0) - is_shared[::-1].argmax(axis=0)
        selected = np.flatnonzero(
            (span >= equal_words) | _has_min_shared_runs(is_shared)
        )
        here = here.take(selected, axis=1)
        there = there.take(selected, axis=1)
        has_min_runs = _has_min_shared_runs(is_shared[:, selected])
        matches_before = _equal_by_edits(
            here[:radius][::-1], there[:radius][::-1], edits
        )
        matches_after = _equal_by_edits(here[radius:], there[radius:], edits)
        is_alignable = (matches_before[:-1] + matches_after[-2::-1]).max(
            axis=0
        ) >= equal_words
        chain_candidates = np.flatnonzero(
            ~is_alignable
            & has_min_runs
            & (matches_before[-1] + matches_after[-1] >= equal_words)
        )
        is_alignable[chain_candidates] = _has_min_shared_runs(
            _find_shared_ngrams(
                there.take(chain_candidates, axis=1),
                here.take(chain_candidates, axis=1),
                edits,
            )
        )
        passed[batch[selected]] = is_alignable
    return passed


def may_extend_to_passage(
    words: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    lengths: np.ndarray,
    least: int,
) -> np.ndarray:
    """Check whether extending each match on its own may reach the ``least`` matching words a passage requires.

    It cannot if the texts diverge on both sides before that and share no n-gram within the next few words.
    """
    passed = np.zeros(len(starts), bool)
    offsets = np.arange(least)
    lookahead = np.arange(BASE_EDIT_BUDGET + NGRAM_SIZE)[:, None]
    for batch_start in range(0, len(starts), _ALIGNMENT_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _ALIGNMENT_BATCH_SIZE)
        equal_words = lengths[batch].astype(np.int64)
        for edge, direction in ((-1, -1), (lengths[batch], 1)):
            sides = (words, starts[batch] + edge), (source, source_starts[batch] + edge)
            mismatches = np.not_equal(
                *(
                    text.take(pos[:, None] + direction * offsets, mode="clip")
                    for text, pos in sides
                )
            )
            exact_lengths = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), least
            )
            here, there = (
                text.take(pos + direction * (exact_lengths + lookahead), mode="clip")
                for text, pos in sides
            )
            matches = here[:, None] == there
            passed[batch] |= (
                matches[2:, 2:] & matches[1:-1, 1:-1] & matches[:-2, :-2]
            ).any(axis=(0, 1))
            equal_words += exact_lengths
        passed[batch] |= equal_words >= least
    return passed


def _sort_ngrams(
    one: np.ndarray, other: np.ndarray, keys: np.ndarray
) -> Iterator[np.ndarray]:
    """Sort each window pair's n-gram hashes into a row of ``keys`` and yield the flat indices where a hash switches windows."""
    for start in range(0, len(one), _SORT_BATCH_SIZE):
        batch = slice(start, start + _SORT_BATCH_SIZE)
        half = keys.shape[1] // 2
        keys[batch, :half] = hash_window_ngrams(one[batch])
        np.bitwise_or(hash_window_ngrams(other[batch]), 1, out=keys[batch, half:])
        keys[batch].sort(axis=1)
        flat_keys = keys[batch].ravel()
        yield np.flatnonzero(flat_keys[1:] ^ flat_keys[:-1] == 1) + start * keys.shape[
            1
        ]


def _filter_in_batches(
    predicate: Callable,
    one: np.ndarray,
    other: np.ndarray,
    rows: np.ndarray,
    batch_size: int,
) -> np.ndarray:
    batches = (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )
    return np.concatenate(
        [
            rows[:0],
            *(
                batch[predicate(one.take(batch, 0), other.take(batch, 0))]
                for batch in batches
            ),
        ]
    )


def _have_separated_ngrams(
    one: np.ndarray, other: np.ndarray, edits: int
) -> np.ndarray:
    """Check whether each window pair may share several runs within the band, or two n-grams that span a full passage."""
    here, there = (
        _hash_ngrams_16bit(windows.T, padding)
        for windows, padding in ((one, 0), (other, edits))
    )
    is_shared = np.zeros(here.shape, bool)
    for diagonal in range(2 * edits + 1):
        is_shared |= there[diagonal : diagonal + len(here)] == here
    is_shared = is_shared.view(np.uint8)
    positions = np.arange(len(here), dtype=np.uint8)[:, None]
    span = (
        (is_shared * positions).max(axis=0).astype(np.int16)
        + (is_shared * positions[::-1]).max(axis=0)
        - len(here)
        + 2
    )
    may_have_min_runs = (is_shared.sum(axis=0, dtype=np.uint8) >= _MIN_SHARED_RUNS) & (
        span >= 2 * _MIN_SHARED_RUNS - 1
    )
    return may_have_min_runs | (span + NGRAM_SIZE - 1 >= one.shape[1] // 2 - edits)


def _hash_ngrams_16bit(columns: np.ndarray, padding: int) -> np.ndarray:
    padded = _pad_columns(columns, padding, np.uint16)
    return (
        padded[:-2] + padded[1:-1] * np.uint16(0x0101) + padded[2:] * np.uint16(0x9E37)
    )


def _pad_columns(columns: np.ndarray, padding: int, dtype: type) -> np.ndarray:
    padded = np.full(
        (len(columns) + 2 * padding, columns.shape[1]), _PADDING_VALUE, dtype
    )
    padded[padding : padding + len(columns)] = columns
    return padded


def _passes_lcs_bound(one: np.ndarray, other: np.ndarray, edits: int) -> np.ndarray:
    """Check a fast bit-parallel bound on ``_equal_by_edits`` in both directions, with each band row in one integer.

    The longest common subsequence (LCS) bounds the number of matching words, and every word outside it is an edit.
    Between two shared n-grams, each segment of the first text that no single diagonal matches contains an edit.
    """
    radius = one.shape[1] // 2
    here, there = _pad_columns(one.T, 0, one.dtype), _pad_columns(
        other.T, edits, other.dtype
    )
    # Scan both halves outward from the match. Start two words early to include n-grams that straddle its start.
    here, there = (
        np.hstack([windows[::-1][radius - 2 :], windows[radius - 2 :]])
        for windows in (here, there)
    )
    masks = _match_bitmasks(here, there, edits)
    shared_before, shared_after = np.hsplit(
        masks[2:] & masks[1:-1] & masks[:-2] != 0, 2
    )
    has_min_runs = _has_min_shared_runs(np.vstack([shared_before[:1:-1], shared_after]))
    masks[:2] = 1 << edits
    for row in range(2, edits + 2):
        other_half_mask = (1 << edits + 2 - row) - 1
        masks[row] = (
            masks[row] & ~other_half_mask
            | (here[row] == _PADDING_VALUE) * other_half_mask
        )
    ngram_ends = masks[2:] & masks[1:-1] & masks[:-2]
    has_ngram_end, (lcs_increments, is_reachable) = ngram_ends != 0, np.zeros(
        (2, *ngram_ends.shape), bool
    )
    (unmatched, diagonals), gap_edits = np.full((2, ngram_ends.shape[1]), -1), np.zeros(
        ngram_ends.shape[1], np.int8
    )
    for row, matches in enumerate(masks[2:]):
        new_matches = unmatched & matches
        carry_sum = unmatched + new_matches
        lcs_increments[row], unmatched = (
            carry_sum >= 0,
            (carry_sum | unmatched - new_matches) >> 1,
        )
        diagonals &= matches
        needs_edit = diagonals == 0
        gap_edits += needs_edit.view(np.int8)
        is_reachable[row] = has_ngram_end[row] & (gap_edits <= BASE_EDIT_BUDGET)
        gap_edits *= (~is_reachable[row]).view(np.int8)
        diagonals |= -(needs_edit | is_reachable[row]).view(np.int8)
    lcs_lengths = lcs_increments.view(np.int8)
    for row in range(1, radius):
        lcs_lengths[row] += lcs_lengths[row - 1]

    inner_diagonals = (1 << 2 * edits - BASE_EDIT_BUDGET) - (1 << BASE_EDIT_BUDGET + 1)
    exceeds_window = (gap_edits <= BASE_EDIT_BUDGET) | (
        is_reachable & (ngram_ends & ~inner_diagonals != 0)
    ).any(axis=0)
    chained_matches = (
        np.where(
            exceeds_window,
            radius,
            (lcs_lengths * is_reachable.view(np.int8)).max(axis=0),
        )
        .reshape(2, -1)
        .sum(axis=0)
    )
    has_ngram_end[-1] = True
    matches, min_edits = (
        lcs_lengths * has_ngram_end.view(np.int8),
        np.arange(1, radius + 1, dtype=np.int8)[:, None] - lcs_lengths,
    )
    matches_by_budget = [
        (matches * (min_edits <= budget).view(np.int8)).max(axis=0)
        for budget in range(edits + 1)
    ]
    matches_before, matches_after = np.hsplit(np.array(matches_by_budget, np.int16), 2)
    return (
        np.maximum(
            (matches_before + matches_after[::-1]).max(axis=0),
            chained_matches * has_min_runs,
        )
        >= radius - edits
    )


def _match_bitmasks(here: np.ndarray, there: np.ndarray, max_shift: int) -> np.ndarray:
    """Return a bitmask of the diagonals on which each word matches. ``there`` is padded by ``max_shift`` at both ends."""
    masks = np.zeros(here.shape, "<i8")
    for bit_offset in range(0, 2 * max_shift + 1, 8):
        byte = np.zeros(here.shape, np.uint8)
        for diagonal in reversed(
            range(bit_offset, min(bit_offset + 8, 2 * max_shift + 1))
        ):
            byte += byte
            byte += (there[diagonal : diagonal + len(here)] == here).view(np.uint8)
        masks.view(np.uint8)[:, bit_offset // 8 :: 8] = byte
    return masks


def _diagonal_view(marks: np.ndarray, max_shift: int) -> np.ndarray:
    """Return a view of the word hashes within ``max_shift`` of each position, given one window per column."""
    padded = np.pad(
        marks, ((max_shift, max_shift), (0, 0)), constant_values=_PADDING_VALUE
    )
    return sliding_window_view(padded, 2 * max_shift + 1, axis=0).swapaxes(1, 2)


def _equal_by_edits(here: np.ndarray, there: np.ndarray, edits: int) -> np.ndarray:
    """Return an upper bound on each column pair's matching words, from the first row to a shared n-gram or the last row.

    The result has one row per edit budget. An extra final row covers chains of n-grams separated by small gaps, and
    counts all words if the chain leaves the window. Computes banded edit distance one row at a time across all pairs.
    """
    dtype = np.min_scalar_type(-len(here) - 2 * edits - 2)
    shifts = np.arange(-edits, edits + 1, dtype=dtype)[:, None]
    dp_tables = np.tile(np.abs(shifts), (2, 1, here.shape[1]))
    (costs, gap_edits), extra_length = dp_tables, shifts.clip(min=0)
    min_edits, max_matches, chained_matches = np.zeros((3, *here.shape), dtype)
    mismatches = deque([shifts != 0] * NGRAM_SIZE, NGRAM_SIZE)
    exceeds_window = np.zeros(here.shape[1], bool)
    for row, band in enumerate(_diagonal_view(there, edits)):
        mismatches.append(band != here[row])
        deletion_costs = dp_tables[:, 1:] + 1
        dp_tables += mismatches[-1].view(np.int8)
        ngram_ends = ~reduce(np.logical_or, mismatches)
        can_extend = gap_edits <= BASE_EDIT_BUDGET
        match_counts = (extra_length + (row + 1) - costs) * (
            ngram_ends.view(np.int8) if row + 1 < len(here) else 1
        )
        max_matches[row], min_edits[row] = match_counts.max(axis=0), costs.min(axis=0)
        chained_matches[row] = (match_counts * can_extend.view(np.int8)).max(axis=0)
        gap_edits *= (~(ngram_ends & can_extend)).view(np.int8)
        np.minimum(dp_tables[:, :-1], deletion_costs, out=dp_tables[:, :-1])
        for step in (1 << power for power in range(edits.bit_length())):
            np.minimum(
                dp_tables[:, step:],
                dp_tables[:, :-step] + step,
                out=dp_tables[:, step:],
            )
        exceeds_window |= np.minimum(gap_edits[0], gap_edits[-1]) <= BASE_EDIT_BUDGET
    exceeds_window |= gap_edits.min(axis=0) <= BASE_EDIT_BUDGET
    matches_by_budget = [
        (max_matches * (min_edits <= budget)).max(axis=0) for budget in range(edits + 1)
    ]
    return np.array(
        [
            *matches_by_budget,
            np.where(exceeds_window, len(here), chained_matches.max(axis=0)),
        ],
        np.int32,
    )


def _find_shared_ngrams(
    here: np.ndarray, there: np.ndarray, max_shift: int
) -> np.ndarray:
    """Flag the n-grams of ``here`` that occur within ``max_shift`` positions in the same column of ``there``."""
    matches = _diagonal_view(there, max_shift) == here[:, None]
    return np.array(
        [
            (matches[row] & matches[row + 1] & matches[row + 2]).any(axis=0)
            for row in range(len(here) - 2)
        ]
    )


def _has_min_shared_runs(is_shared: np.ndarray) -> np.ndarray:
    return (
        is_shared[0] + (is_shared[1:] > is_shared[:-1]).sum(axis=0, dtype=np.int16)
        >= _MIN_SHARED_RUNS
    )
