"""Groups of similar sets and their token unions. Each group is one row of the token-group matrix."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from lateline.llm.arrays import lengths_to_offsets
from lateline.llm.links import find_component_roots

STORED_COLUMNS = ("ids", "copies", "sizes", "union", "cells")

_MAX_CELLS = 1 << 18
_COLUMNS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class SetGroup:
    """A group of token sets stored as a sparse membership matrix.

    ``cells`` concatenates each member's indices into the sorted ``union``, and ``sizes`` holds their token counts.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, members: list[dict]) -> "SetGroup":
        """Build a group from ``id, copies, shingles`` rows."""
        shingle_sets = [
            np.frombuffer(member["shingles"], np.int64) for member in members
        ]
        union, cells = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        ids, copies = (
            np.array([member[name] for member in members], np.int64)
            for name in ("id", "copies")
        )
        return cls(
            ids,
            copies,
            np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64),
            union,
            cells.astype(np.int32),
        )

    @classmethod
    def read(cls, row: dict) -> "SetGroup":
        return cls(
            *(
                np.frombuffer(row[name], np.int32 if name == "cells" else np.int64)
                for name in STORED_COLUMNS
            )
        )

    def stored(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in STORED_COLUMNS}

    def links_to(self, other: "SetGroup", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the member pairs across the two groups that meet the Jaccard threshold.

        Each member is a query whose overlap with any set in ``other`` is bounded by its overlap with that group's
        union. The other group is skipped unless a query passes this bound, and only qualifying sets are compared.
        """
        adjacency = np.zeros((len(self.ids), len(other.ids)), bool)
        _, self_indices, other_indices = np.intersect1d(
            self.union, other.union, assume_unique=True, return_indices=True
        )
        queries, query_cells = self._qualifying(self_indices, threshold)
        if len(queries):
            candidates, candidate_cells = other._qualifying(other_indices, threshold)
            intersection_sizes = np.zeros((len(queries), len(candidates)), np.int64)
            for start in range(0, len(self_indices), _COLUMNS_AT_ONCE):
                columns = range(start, min(start + _COLUMNS_AT_ONCE, len(self_indices)))
                left = _to_dense_matrix(query_cells, len(queries), columns)
                right = _to_dense_matrix(candidate_cells, len(candidates), columns)
                intersection_sizes += (left @ right.T).astype(np.int64)
            union_sizes = (
                self.sizes[queries, None] + other.sizes[candidates] - intersection_sizes
            )
            adjacency[np.ix_(queries, candidates)] = (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
        return adjacency

    def prefixes(
        self, group_frequencies: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's minimum set size and maximum match size, over members whose prefix contains it.

        With tokens ordered by group frequency, the first token shared by two similar sets appears early in both,
        and the later it appears, the smaller the matching set must be (Xiao et al., 2008). Tokens of the union
        that are in no prefix have a maximum match size of 0.
        """
        order = np.argsort(group_frequencies, kind="stable")
        ranks = np.argsort(order)[self.cells]
        min_sizes = np.full(len(self.union), self.sizes.max())
        max_match_sizes = np.zeros(len(self.union), np.int64)
        numerator = threshold.numerator
        denominator = threshold.denominator
        for start, end in pairwise(lengths_to_offsets(self.sizes).tolist()):
            size = end - start
            prefix = order[
                np.sort(ranks[start:end])[
                    : size * (denominator - numerator) // denominator + 1
                ]
            ]
            size_limits = (size - np.arange(len(prefix))) * (
                numerator + denominator
            ) // numerator - size
            min_sizes[prefix] = np.minimum(min_sizes[prefix], size)
            max_match_sizes[prefix] = np.maximum(max_match_sizes[prefix], size_limits)
        return min_sizes, max_match_sizes

    def _qualifying(
        self, shared_indices: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members with enough shared tokens, and the sparse coordinates of their shared-token submatrix."""
        token_to_column = np.full(len(self.union), -1)
        token_to_column[shared_indices] = np.arange(len(shared_indices))
        rows = np.repeat(np.arange(len(self.ids)), self.sizes)
        columns = token_to_column[self.cells]
        max_overlap = np.bincount(rows[columns >= 0], minlength=len(self.ids))
        is_candidate = (
            max_overlap * threshold.denominator >= self.sizes * threshold.numerator
        )
        cell_mask = (columns >= 0) & is_candidate[rows]
        return np.flatnonzero(is_candidate), np.stack(
            [np.cumsum(is_candidate)[rows[cell_mask]] - 1, columns[cell_mask]]
        )


def form_groups(
    rows: Iterable[dict], max_members: int, threshold: Fraction
) -> Iterator[tuple[SetGroup, np.ndarray]]:
    """Yield bounded-size groups of similar sets, each with the adjacency matrix of its members.

    ``rows`` must be sorted by ``least``, the MinHash value, which two sets share with probability equal to their
    Jaccard similarity. Each batch with the same value is split into its largest connected component and the rest.
    """
    for members in _batch_sets(rows, max_members):
        group = SetGroup.of(members)
        adjacency = (
            group.links_to(group, threshold)
            if len(members) > 1
            else np.ones((1, 1), bool)
        )
        roots = find_component_roots(len(members), *np.nonzero(adjacency))
        in_largest = roots == np.bincount(roots).argmax()
        if in_largest.all():
            yield group, adjacency
        else:
            for indices in (np.flatnonzero(in_largest), np.flatnonzero(~in_largest)):
                yield SetGroup.of([members[index] for index in indices]), adjacency[
                    np.ix_(indices, indices)
                ]


def _batch_sets(rows: Iterable[dict], max_members: int) -> Iterator[list[dict]]:
    batch, n_cells = [], 0
    for row in rows:
        if batch and (
            row["least"] != batch[0]["least"]
            or len(batch) == max_members
            or n_cells >= _MAX_CELLS
        ):
            yield batch
            batch, n_cells = [], 0
        batch.append(row)
        n_cells += row["n_shingles"]
    if batch:
        yield batch


def _to_dense_matrix(cells: np.ndarray, n_rows: int, columns: range) -> np.ndarray:
    row_indices, column_indices = cells[
        :, (cells[1] >= columns.start) & (cells[1] < columns.stop)
    ]
    matrix = np.zeros((n_rows, len(columns)), np.float32)
    matrix[row_indices, column_indices - columns.start] = 1
    return matrix
