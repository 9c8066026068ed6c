"""Ragged arrays in NumPy: a flat array of values, plus ``offsets`` marking each row's start and the last row's end."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each given position in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def count_by_row(offsets: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group rows into slices totalling about ``target_size``. Oversized rows are not split."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_in_range(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of which ``size`` positions fall in any range. Ranges may overlap, be empty or be out of bounds."""
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts.clip(0, size), ends)
    return np.maximum.accumulate(max_ends[:-1]) > np.arange(size)


def pack_binary(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Pack each row into a single binary value, which Spark handles as opaque bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat values and offsets. The array must not contain nulls."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
