"""The Silver table, with atomic full rebuilds and incremental loads."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lateline.session import CONCURRENT_WRITER_SETTINGS, with_settings
from lateline.sources.file_table import (
    FileTable,
    build_glob_pattern,
    create_file_stream_reader,
)
from lateline.sources.files import UniqueFolder, StoragePath
from lateline.sources.versioned import TableVersion, VersionedTable

_REBUILD = "rebuild"
_INCREMENT = "increment "
_SUPERSEDED = "superseded_increments"


@dataclass(frozen=True)
class SilverTable(FileTable):
    """A table that writes each rebuild or increment to its own partitioned folder and commits it with a version file.

    No file is moved or replaced, so an interrupted load leaves the table unchanged. Until its first rebuild, the
    table also includes any unversioned files at its path, such as those from a data folder or a stream.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        return self._whole(
            spark, super().read, lambda folders: self._read_folders(spark, folders)
        )

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the currently committed loads. Only unversioned files are picked up as they arrive."""

        def stream_loads(folders: Collection[str]) -> DataFrame:
            reader = create_file_stream_reader(spark, files_per_batch).option(
                "basePath", self._root
            )
            return self._as_silver(
                reader.load(
                    build_glob_pattern(self._root, folders),
                    self.file_format,
                    self._load_schema,
                )
            )

        return self._whole(
            spark,
            lambda _: FileTable.stream(self, spark, files_per_batch),
            stream_loads,
        )

    def overwrite(
        self, df: DataFrame, verify: Callable[[DataFrame], object] | None = None
    ) -> object:
        """Overwrite the table, committing only after ``verify`` has read the written rows without raising."""
        spark, folder = df.sparkSession, self._write(df)
        verify_result = verify and verify(self._read_folders(spark, [folder]))
        versions = self._versions(spark)
        superseded = sorted(
            {*versions.notes().get(_SUPERSEDED, ()), *self.loads(spark)}
        )
        versions.commit(
            TableVersion(self.schema.jsonValue(), {_REBUILD: folder}),
            notes={_SUPERSEDED: superseded},
        )
        return verify_result

    def append_once(self, df: DataFrame, load_id: str) -> bool:
        """Append the rows unless ``load_id`` is already committed, and return whether any were appended.

        A rebuild may or may not include an earlier increment. If that increment is replayed, only the rows
        missing from the table are appended.
        """
        spark = df.sparkSession
        versions = self._versions(df.sparkSession)
        if load_id in self.loads(spark):
            return False
        is_superseded = load_id in versions.notes().get(_SUPERSEDED, ())
        folder = self._write(self._lacking(df) if is_superseded else df)
        versions.commit(
            TableVersion(self.schema.jsonValue(), {_INCREMENT + load_id: folder}),
            days=(),
        )
        return not (is_superseded and self._read_folders(spark, [folder]).isEmpty())

    def loads(self, spark: SparkSession) -> list[str]:
        """Return the IDs of the incremental loads since the last rebuild."""
        return [
            name.removeprefix(_INCREMENT)
            for name in self._folders(spark)
            if name != _REBUILD
        ]

    @property
    def _root(self) -> str:
        """The root folder for loads. The leading underscore hides it from readers of the unversioned files."""
        return f"{self.path}/_loads"

    @property
    def _load_schema(self) -> StructType:
        *data_fields, category_field = self._read_schema
        return StructType(
            [*data_fields, StructField("load", StringType()), category_field]
        )

    def _versions(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, self._root)

    def _folders(self, spark: SparkSession) -> dict[str, str]:
        version = (
            StoragePath(spark, self._root).exists() and self._versions(spark).current()
        )
        return version.folders if version else {}

    def _whole(
        self, spark: SparkSession, read_unversioned: Callable, read_loads: Callable
    ) -> DataFrame:
        folders = self._folders(spark)
        if _REBUILD in folders:
            return read_loads(folders.values())
        if folders:
            return read_unversioned(spark).unionByName(read_loads(folders.values()))
        if (
            StoragePath(spark, self._root).exists()
            and not StoragePath(spark, self.path).names()
        ):
            raise FileNotFoundError(f"the first load of {self.path} has not finished")
        return read_unversioned(spark)

    def _write(self, df: DataFrame) -> str:
        folder = UniqueFolder(df.sparkSession, self._root, "load=rows")
        with with_settings(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
            self._writer(df).save(str(folder))
        return folder.name

    def _read_folders(self, spark: SparkSession, folders: Collection[str]) -> DataFrame:
        paths = [f"{self._root}/{folder}" for folder in folders]
        return self._as_silver(
            spark.read.load(
                paths, self.file_format, self._load_schema, basePath=self._root
            )
        )

    def _as_silver(self, df: DataFrame) -> DataFrame:
        """Restore empty categories: Spark reads an empty partition value as null, but a category is never null."""
        category = F.when(F.col("delay_category").isNull(), "").otherwise(
            F.col("delay_category")
        )
        return df.withColumn("delay_category", category).select(*self.schema.names)

    def _lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows missing from the table, using EXCEPT ALL semantics and ignoring ``processed_at``."""
        poll_ts = F.col("ingested_at")
        bounds = df.agg(
            *(
                c.cast("string")
                for c in (F.min(poll_ts), F.max(poll_ts), F.max("processed_at"))
            )
        ).first()
        min_ts, max_ts, processed_at = (
            F.lit(value).cast("timestamp_ntz") for value in bounds
        )
        existing_df = self.read(df.sparkSession).filter(
            poll_ts.isNull() | poll_ts.between(min_ts, max_ts)
        )
        missing_df = (
            df.select(*self.schema.names)
            .drop("processed_at")
            .exceptAll(existing_df.drop("processed_at"))
        )
        return missing_df.withColumn("processed_at", processed_at)
