"""A table backed by a directory of data files with an explicit schema."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from lateline.sources.files import UniqueFolder, StoragePath

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# On an object store a move is a server-side copy, so the caller only waits on I/O.
_MAX_CONCURRENT_MOVES = 32

# By default a file stream ignores files a week older than the newest, which would skip old files copied in later.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that splits a backlog into micro-batches, sized by default to a few tasks per core."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def build_glob_pattern(directory: str, names: Iterable[str]) -> str:
    """Build a glob for the given entries. A file stream accepts one directory or glob, but not a list or a file."""
    return f"{directory}/{{{','.join(sorted(names))}}}"


@dataclass(frozen=True)
class FileTable:
    """A file-based table. Reads return columns in schema order, even if the table is partitioned or empty."""

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def exists(self, spark: SparkSession) -> bool:
        return StoragePath(spark, self.path).exists()

    def create(self, spark: SparkSession) -> None:
        """Create the table directory so that it can be read before the first write."""
        StoragePath(spark, self.path).make_folder()

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows. The remains of an ``overwrite`` that has not finished do not pass for a table."""
        self._require_whole(spark)
        return spark.read.load(self.path, self.file_format, self._read_schema).select(
            *self.schema.names
        )

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the existing rows, followed by any that are appended later."""
        if not self.exists(spark):
            raise FileNotFoundError(f"no table at {self.path}")
        return self.follow(spark, files_per_batch)

    def follow(
        self,
        spark: SparkSession,
        files_per_batch: int | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Stream a table that may not exist yet, optionally adding each row's source file name as ``file``."""
        self._require_whole(spark)
        path = self.path
        table_path = StoragePath(spark, self.path)
        if table_path.is_file() or not table_path.exists():
            parent_dir, _, name = path.rpartition("/")
            path = build_glob_pattern(parent_dir or ".", [name])
        df = create_file_stream_reader(spark, files_per_batch).load(
            path, self.file_format, self._read_schema
        )
        name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        ).alias("file")
        return df.select(*self.schema.names, *([name] if with_file else []))

    def overwrite(
        self, df: DataFrame, verify: Callable[[DataFrame], object] | None = None
    ) -> object:
        """Overwrite all partitions of the table. Returns the result of ``verify`` on the written data, if given."""
        (self._loads(df.sparkSession) / "_overwritten").make_folder()
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )
        (StoragePath(df.sparkSession, self.path) / "_complete").make_folder()
        return verify and verify(self.read(df.sparkSession))

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to the table with exactly-once semantics."""
        writer = (
            df.select(*self.schema.names)
            .writeStream.format(self.file_format)
            .outputMode("append")
        )
        return writer.partitionBy(*self.partition_by).option("path", self.path)

    def append_once(self, df: DataFrame, load_id: str) -> bool:
        """Append rows idempotently. Returns False if ``load_id`` was already loaded, and True otherwise.

        Rows are written to a staging directory and then moved into the table. A retry rewrites them only if
        staging did not complete, and otherwise moves the remaining files, so no rows are duplicated.
        """
        if self.file_format == "delta":
            raise ValueError(
                "files cannot be moved into a Delta table; use its own transactions"
            )
        spark = df.sparkSession
        table_path = StoragePath(spark, self.path)
        if (table_path / "_spark_metadata").exists():
            raise ValueError(
                f"{self.path} belongs to a stream; its readers would not see the added rows"
            )
        load_dir = self._loads(spark) / f"id={quote(load_id, safe='')}"
        staged_marker = load_dir / "_staged.json"
        loaded_marker = load_dir / "_loaded"
        if loaded_marker.exists():
            return False
        if not staged_marker.exists():
            attempt_dir = UniqueFolder(spark, str(load_dir), "rows")
            self._writer(df).save(str(attempt_dir))
            staged_marker.write_json({"folder": attempt_dir.name})
        staging_dir = load_dir / staged_marker.read_json()["folder"]
        table_path.make_folder()
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    lambda name: (staging_dir / name).move_to(table_path / name),
                    staging_dir.entries_absent_from(table_path),
                )
            )
        loaded_marker.make_folder()
        return True

    def loads(self, spark: SparkSession) -> list[str]:
        """Return the IDs of the loads completed by ``append_once``."""
        loads_dir = self._loads(spark)
        completed_loads = [
            name
            for name in loads_dir.names()
            if (loads_dir / name / "_loaded").exists()
        ]
        return [unquote(name.removeprefix("id=")) for name in completed_loads]

    @property
    def _read_schema(self) -> StructType | None:
        """The schema with partition columns last, matching partition discovery. None for Delta, which stores its own."""
        if self.file_format == "delta":
            return None
        return StructType(
            sorted(self.schema, key=lambda field: field.name in self.partition_by)
        )

    def _require_whole(self, spark: SparkSession) -> None:
        """Raise if the last ``overwrite`` is incomplete. It deletes the previous completion marker with the old data."""
        if (self._loads(spark) / "_overwritten").exists() and not StoragePath(
            spark, f"{self.path}/_complete"
        ).exists():
            raise RuntimeError(f"the last overwrite of {self.path} has not finished")

    def _loads(self, spark: SparkSession) -> StoragePath:
        return StoragePath(spark, f"{self.path.rstrip('/')}.loads")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.select(*self.schema.names)
            .write.format(self.file_format)
            .partitionBy(*self.partition_by)
        )
