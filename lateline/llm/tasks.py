"""Helpers for running numpy code inside Spark tasks, one size-limited slice of rows at a time."""

import gc
import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lateline.llm.arrays import slice_by_size
from lateline.session import with_settings
from lateline.sources.scratch import as_scratch_table, create_scratch_folder

# Maps column names to values, given as lists, numpy arrays or Arrow arrays.
Columns = Mapping[str, object]
SaveFn = Callable[[DataFrame], DataFrame]

MIB = 1 << 20
SLICE_BYTES = 4 * MIB

_STEP_SETTINGS = {
    # A saved step's shuffle files are never read again, so only one step's files need to be on disk at a time.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES),
}
# Writers and readers hold a whole row group in memory. Rows may be large, so check the row group size often.
_INTERMEDIATE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(SLICE_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()
_ship_library_lock = threading.Lock()


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def is_sample_candidate(
    row_hash: Column, sample_size: int, row_count: Column
) -> Column:
    """Prefilter 64-bit hashes to the lowest ``sample_size`` of ``row_count``, plus about as many as a safety margin."""
    return row_hash / 2.0**64 + 0.5 <= F.try_divide(
        F.lit(2 * sample_size + 50), row_count
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def save_intermediate(df: DataFrame) -> DataFrame:
    """Write an operator's intermediate result to shared storage so that it survives executor loss."""
    with with_settings(df.sparkSession, _STEP_SETTINGS):
        return as_scratch_table(df)


@contextmanager
def passing_steps() -> Iterator[SaveFn]:
    """Yield a variant of ``save_intermediate`` for results read only inside the block. Their files are deleted on exit."""
    folders = []

    def save(df: DataFrame) -> DataFrame:
        folders.append(folder := create_scratch_folder(df.sparkSession, "table"))
        with with_settings(df.sparkSession, _STEP_SETTINGS):
            df.write.options(**_INTERMEDIATE_WRITE_OPTIONS).parquet(str(folder))
        return df.sparkSession.read.schema(df.schema).parquet(str(folder))

    try:
        yield save
    finally:
        for folder in folders:
            folder.discard()


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the per-row columns returned by ``compute(texts, *extra_cols)``, replacing any with the same names."""
    output_schema, to_record_batch = _prepare_arrow_udf(docs.sparkSession, schema)

    def process_batch(*columns):
        slices = _slice_by_bytes(columns[0], slice_bytes)
        output_batches = [
            to_record_batch(compute(*(column[part] for column in columns)))
            for part in slices
        ]
        _release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in output_batches])

    # Mark the UDF nondeterministic, or Spark would evaluate it again for every filter on its result.
    compute_udf = F.arrow_udf(process_batch, output_schema).asNondeterministic()
    result_col = temp_column_name()
    computed_df = docs.withColumn(
        result_col, compute_udf(sanitized_text(), *extra_cols)
    )
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows to any number of output rows. ``text`` is cleaned with ``sanitized_text`` first."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            compute(batch[part])
            for batch in batches
            for part in _slice_by_bytes(batch["text"], slice_bytes)
        )

    return map_batches(df.withColumn("text", sanitized_text()), process_batches, schema)


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's iterator of record batches to any number of output rows."""
    output_schema, to_record_batch = _prepare_arrow_udf(df.sparkSession, schema)

    def process_partition(batches):
        yield from map(to_record_batch, compute(batches))
        _release_memory()

    return df.mapInArrow(process_partition, output_schema)


def map_rows(
    df: DataFrame, compute: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Like ``map_batches``, for rows that each involve enough work to justify row-by-row processing."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_size = [], 0
        for result in compute(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffered_size += sum(
                len(value) if isinstance(value, (bytes, np.ndarray)) else 8
                for value in result.values()
            )
            if buffered_size >= MIB:
                yield _rows_to_columns(buffer)
                buffer, buffered_size = [], 0
        if buffer:
            yield _rows_to_columns(buffer)

    return map_batches(df, process_batches, schema)


def map_groups(
    groups: GroupedData, compute: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each group to any number of output rows. The caller must ensure that every group fits in task memory."""
    output_schema, to_record_batch = _prepare_arrow_udf(groups.session, schema)

    def process_group(group):
        result = pa.table(to_record_batch(compute(group)))
        _release_memory()
        return result

    return groups.applyInArrow(process_group, output_schema)


def _release_memory() -> None:
    """Return memory freed by Arrow and numpy to the OS. An executor's idle workers otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    _freeze_gc()


@cache
def _freeze_gc() -> None:
    """Exempt live objects from the GC that workers run after each task. Scanning all modules takes longer than a short task."""
    gc.collect()
    gc.freeze()


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Split rows into slices of about ``slice_bytes`` bytes of text. An oversized text is never split."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def _prepare_arrow_udf(
    spark: SparkSession, schema: str
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    _ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return spark_schema, lambda columns: pa.RecordBatch.from_pydict(
        dict(columns), arrow_schema
    )


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it doesn't have to be installed on them."""
    with _ship_library_lock:
        if spark.sparkContext not in _contexts_with_library:
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for name, source in _iter_module_files(
                    resources.files("lateline"), "lateline"
                ):
                    archive.writestr(name, source)
            zip_path = create_scratch_folder(spark, "library") / "lateline-tasks.zip"
            zip_path.write_bytes(buffer.getvalue())
            spark.sparkContext.addPyFile(zip_path.absolute())
            _contexts_with_library.add(spark.sparkContext)


def _iter_module_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
