"""Pack small records for shuffling. A packed row (cell) holds the records one task sends another, an array per field."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lateline.llm.arrays import (
    pack_binary,
    find_run_offsets,
    slice_by_size,
    unpack_binary,
)
from lateline.llm.tasks import MIB, Columns

# Signed integer arrays keyed by field name. A field has the same dtype in every packed row of a table.
Records = dict[str, np.ndarray]

RECORDS_AT_ONCE = 1 << 20
CHUNK_BYTES = MIB // 4

_SHUFFLED_BYTES_PER_WORD = 4
_SMALL_SHUFFLE_BYTES = 64 * MIB
_PRIME, _FACTOR = 2**31 - 1, 1_327_217_885


def estimate_num_tasks(num_records: int) -> int:
    """Return the number of tasks needed for each task's records to fit in memory."""
    return max(1, math.ceil(num_records / RECORDS_AT_ONCE))


def estimate_shuffle_passes(shuffle_bytes: int, words: int) -> int:
    """Return the number of shuffle passes needed to limit disk usage to a few bytes per word."""
    return max(
        1,
        math.ceil(
            shuffle_bytes / max(_SHUFFLED_BYTES_PER_WORD * words, _SMALL_SHUFFLE_BYTES)
        ),
    )


def assign_task(
    ids: np.ndarray | Column, tasks: int | np.ndarray
) -> np.ndarray | Column:
    """Hash-partition ids evenly across tasks, with identical results in NumPy and Spark."""
    long_ids = ids.astype(np.int64) if isinstance(ids, np.ndarray) else ids
    return (long_ids % _PRIME + _PRIME) * _FACTOR % _PRIME % tasks


def assign_hash_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Distribute hashes evenly across buckets by their low 32 bits, using multiply-shift to avoid division."""
    return (hashes & 0xFFFFFFFF) * num_buckets >> 32


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 64-bit hashes. Presorting with indices in the low bits makes the final sort cheap."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return order[np.argsort(hashes[order], kind="stable")]


def smallest_int_dtype(*values: int) -> np.dtype:
    """Return the smallest signed integer dtype that can hold the values."""
    return np.min_scalar_type(min(min(value, ~value) for value in values))


def packed_schema(*fields: str) -> str:
    return ", ".join(["task int", "size int", *(f"{name} binary" for name in fields)])


def taken(records: Records, indexer: np.ndarray | slice) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def concat_records(parts: list[Records]) -> Records:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def compute_in_chunks(
    batch: pa.RecordBatch, column: str, compute: Callable[[pa.RecordBatch], Records]
) -> Records:
    """Apply ``compute`` in chunks small enough for ``column`` to fit in the CPU cache, and concatenate the results."""
    sizes = pc.binary_length(batch[column]).to_numpy()
    return concat_records(
        [compute(batch[chunk]) for chunk in slice_by_size(sizes, CHUNK_BYTES)]
    )


def pack_records(
    tasks: np.ndarray, records: Records, fields: Iterable[str] = ()
) -> Columns:
    """Pack records into one row per task, preserving their order. Any ``fields`` missing from the records are null."""
    keys = np.sort(tasks << 32 | np.arange(len(tasks)))
    offsets = find_run_offsets(keys >> 32)
    order = keys & 0xFFFFFFFF
    packed = {"task": keys[offsets[:-1]] >> 32, "size": np.diff(offsets)}
    packed |= dict.fromkeys(fields, pa.nulls(len(offsets) - 1, pa.binary()))
    return packed | {
        name: pack_binary(values[order], offsets) for name, values in records.items()
    }


def unpack_records(packed: pa.Table, fields: Iterable[str]) -> Records:
    count = pc.sum(packed["size"]).as_py()
    buffers = {name: unpack_binary(packed[name])[0] for name in fields}
    return {
        name: buffer.view(f"i{len(buffer) // count}")
        for name, buffer in buffers.items()
    }


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_records: float = math.inf
) -> Iterator[pa.Table]:
    """Combine batches of packed rows into tables of about ``target_records`` records, or a single table by default."""
    buffered, count = [], 0
    for batch in batches:
        buffered.append(batch)
        count += pc.sum(batch["size"], min_count=0).as_py()
        if count >= target_records:
            yield pa.Table.from_batches(buffered)
            buffered, count = [], 0
    if count:
        yield pa.Table.from_batches(buffered)
