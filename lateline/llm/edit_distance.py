"""Bit-parallel edit distance, computing one column of the dynamic programming matrix per step (Myers, 1999)."""

from collections.abc import Hashable, Iterator, Sequence


def edit_distance(source: Sequence[Hashable], target: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance: the minimum number of insertions, deletions and substitutions."""
    if not source or not target:
        return len(source) + len(target)
    *_, distance = _iter_edit_distances(source, target, anchored=True)
    return distance


def best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], budget: int
) -> tuple[int, int, int] | None:
    """Return ``(distance, start, end)`` for the substring of ``text`` closest to ``pattern``, or None if over budget.

    Ties are broken by earliest end position, then by shortest length.
    """
    distances = list(_iter_edit_distances(pattern, text, anchored=False))
    min_distance = min(distances, default=budget + 1)
    if min_distance > budget:
        return None
    end = distances.index(min_distance) + 1
    suffix_distances = enumerate(
        _iter_edit_distances(pattern[::-1], text[:end][::-1], anchored=True), 1
    )
    return (
        min_distance,
        end
        - next(
            length for length, distance in suffix_distances if distance == min_distance
        ),
        end,
    )


def _iter_edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> Iterator[int]:
    """Yield the pattern's distance to each prefix of the text, or to that prefix's closest suffix if not anchored.

    Bit ``i`` of ``vert_pos`` or ``vert_neg`` is set when the vertical delta from row ``i`` to ``i + 1`` is +1 or -1.
    """
    symbol_masks: dict[Hashable, int] = {}
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        horiz_pos = horiz_pos << 1 | anchored
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero
        yield distance
