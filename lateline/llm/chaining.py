"""Build fuzzy passage alignments from exact matches between two texts, using collinear chaining.

Positions are word offsets. ``start`` refers to the query text, and ``origin`` to the source it is compared with.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import compress, count, pairwise, product
from operator import ne
from typing import NamedTuple

from lateline.llm.edit_distance import edit_distance

# Gaps between matches are aligned up to this length, and bridged if within the base edit budget or the edit ratio.
_MAX_GAP_WORDS = 256
BASE_EDIT_BUDGET = 8
_MAX_EDIT_RATIO = 0.3
# Extending an alignment may skip a few words in either text, provided as many matching words follow (at least three).
_SKIPS = sorted(
    product(range(BASE_EDIT_BUDGET + 1), repeat=2),
    key=lambda skip: (max(skip), abs(skip[0] - skip[1])),
)[1:]
_RESYNC_WORDS = 3


class Match(NamedTuple):
    start: int
    origin: int
    length: int


class Alignment(NamedTuple):
    start: int
    end: int
    origin: int
    origin_end: int
    edits: int

    @property
    def equal_words(self) -> int:
        """A lower bound on the number of matching words in the alignment."""
        return max(self.end - self.start, self.origin_end - self.origin) - self.edits


class _MaxFenwickTree:
    """A Fenwick tree supporting prefix maximum queries and increase-only point updates in O(log n)."""

    def __init__(self, size: int):
        self._cells = [(float("-inf"), -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._cells):
            self._cells[index] = max(self._cells[index], entry)
            index += index & -index

    def best_before(self, end: int) -> tuple[float, int]:
        best = self._cells[0]
        while end:
            best = max(best, self._cells[end])
            end -= end & -end
        return best


def chain_matches(matches: Sequence[Match], gap_cost: float) -> list[list[Match]]:
    """Partition matches into collinear chains, with the highest-scoring chain first.

    A chain's score is its number of matched words, minus ``gap_cost`` for each word skipped in either text.
    """
    if len(matches) == 1:
        return [list(matches)]
    matches = sorted(matches)
    scores, predecessors = _compute_chain_scores(matches, gap_cost)
    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def select_covering_matches(matches: Sequence[Match]) -> list[Match]:
    """Drop redundant matches while covering the same words. Repetitive text can produce a match at every word."""
    selected: list[Match] = []
    for match in sorted(
        matches, key=lambda match: (match.start, -match.length, match.origin)
    ):
        if (
            not selected
            or match.start + match.length > selected[-1].start + selected[-1].length
        ):
            if (
                len(selected) > 1
                and match.start <= selected[-2].start + selected[-2].length
            ):
                selected.pop()
            selected.append(match)
    return selected


def max_allowed_edits(equal_words: int) -> int:
    """Return the most edits a passage with ``equal_words`` matching words can have within the maximum edit ratio."""
    return int(equal_words * _MAX_EDIT_RATIO / (1 - _MAX_EDIT_RATIO))


def align_chain(
    words: list[int], source: list[int], chain: Sequence[Match]
) -> Iterator[Alignment]:
    """Yield the alignments along a chain, splitting it where the texts differ too much between two matches."""
    anchors = [
        Alignment(start, start + length, origin, origin + length, 0)
        for start, origin, length in chain
        if len(span := words[start : start + length]) == length
        and span == source[origin : origin + length]
    ]
    merged = anchors[:1]
    for previous, anchor in pairwise(anchors):
        gaps = (
            words[previous.end : anchor.start],
            source[previous.origin_end : anchor.origin],
        )
        edits = _count_gap_edits(*gaps)
        gap_equal_words = max(map(len, gaps)) - (edits or 0)
        # Prevent short matches separated by small gaps from merging into a passage that is mostly edits.
        if (
            edits is None
            or merged[-1].edits + edits
            > merged[-1].equal_words + anchor.equal_words + gap_equal_words
        ):
            merged.append(anchor)
        else:
            merged[-1] = merged[-1]._replace(
                end=anchor.end,
                origin_end=anchor.origin_end,
                edits=merged[-1].edits + edits,
            )
    for start, end, origin, origin_end, edits in merged:
        left, source_left, left_edits = _extend_alignment(
            words[:start][::-1], source[:origin][::-1]
        )
        right, source_right, right_edits = _extend_alignment(
            words[end:], source[origin_end:]
        )
        edits += left_edits + right_edits
        yield Alignment(
            start - left,
            end + right,
            origin - source_left,
            origin_end + source_right,
            edits,
        )


def _compute_chain_scores(
    matches: list[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the index of its predecessor (-1 if none).

    The gap cost separates into a start term and an end term. The best predecessor is therefore a prefix maximum
    over the matches that have already ended in the query text, indexed by their end position in the source.
    """
    origin_ends = sorted({match.origin + match.length for match in matches})
    pending = sorted(
        ((match.start + match.length, index) for index, match in enumerate(matches)),
        reverse=True,
    )
    tree = _MaxFenwickTree(len(origin_ends))
    scores = []
    predecessors = []
    for start, origin, length in matches:
        while pending[-1][0] <= start:
            end, index = pending.pop()
            origin_end = matches[index].origin + matches[index].length
            tree.offer(
                bisect_left(origin_ends, origin_end),
                (scores[index] + gap_cost * (end + origin_end), index),
            )
        value, index = tree.best_before(bisect_right(origin_ends, origin))
        prefix_score = value - gap_cost * (start + origin)
        scores.append(length + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)
    return scores, predecessors


def _count_gap_edits(words: list[int], source: list[int]) -> int | None:
    length = max(len(words), len(source))
    if length > _MAX_GAP_WORDS:
        return None
    edits = (
        0 if words == source else edit_distance(*_trim_common_affixes(words, source))
    )
    return edits if edits <= max(BASE_EDIT_BUDGET, _MAX_EDIT_RATIO * length) else None


def _trim_common_affixes(
    words: list[int], source: list[int]
) -> tuple[list[int], list[int]]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    for _ in range(2):
        prefix_length = _common_prefix_length(words, source)
        words = words[prefix_length:][::-1]
        source = source[prefix_length:][::-1]
    return words, source


def _common_prefix_length(words: list[int], source: list[int]) -> int:
    return next(compress(count(), map(ne, words, source)), min(len(words), len(source)))


def _extend_alignment(words: list[int], source: list[int]) -> tuple[int, int, int]:
    """Greedily align both texts from the start, returning the number of words aligned in each and the edit count."""
    pos = source_pos = edits = 0
    while True:
        while (
            pos < len(words)
            and source_pos < len(source)
            and words[pos] == source[source_pos]
        ):
            pos, source_pos = pos + 1, source_pos + 1
        window = words[pos : pos + 2 * BASE_EDIT_BUDGET]
        source_window = source[source_pos : source_pos + 2 * BASE_EDIT_BUDGET]
        skip, source_skip = _find_shortest_skip(window, source_window)
        if not skip + source_skip:
            return pos, source_pos, edits
        edits += edit_distance(window[:skip], source_window[:source_skip])
        pos = pos + skip
        source_pos = source_pos + source_skip


def _find_shortest_skip(words: list[int], source: list[int]) -> tuple[int, int]:
    if not set(zip(words, words[1:], words[2:])).isdisjoint(
        zip(source, source[1:], source[2:])
    ):
        for skip, source_skip in _SKIPS:
            min_run = max(skip, source_skip, _RESYNC_WORDS)
            if (
                len(run := words[skip : skip + min_run]) == min_run
                and run == source[source_skip:][:min_run]
            ):
                return skip, source_skip
    return 0, 0
