"""Bronze layer: an append-only table of raw observations."""

from dataclasses import asdict, dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline import schemas
from lateline.sources.file_table import (
    FileTable,
    build_glob_pattern,
    create_file_stream_reader,
)
from lateline.sources.files import UniqueFolder, StoragePath
from lateline.sources.versioned import TableVersion, VersionedTable

_COMPACTED_FILES = "covered_files"


@dataclass(frozen=True)
class BronzeTable:
    """One logical table in three directories, so that streaming, backfill and compaction can run concurrently.

    The stream and the backfill each append small files to their own directory. Compaction copies those into
    large files and commits a manifest of the source file names. Readers then skip exactly those files without
    opening them, so the storage retention policy can safely expire them.
    """

    streamed: FileTable
    backfilled: FileTable
    compacted_path: str

    def compacted(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(
            spark, self.compacted_path, "kafka_timestamp", day_name="arrival_date"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read every row exactly once across compacted and uncompacted files."""
        self.require(spark)
        compacted = self.compacted(spark)
        if version := compacted.current():
            dfs = [
                compacted.read(version=version),
                *self.rows_in(spark, self.new_files(spark, version)),
            ]
        else:
            dfs = [table.read(spark) for table in self._existing(spark).values()]
        return reduce(DataFrame.unionByName, dfs)

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Stream every row exactly once for the query checkpointed at ``checkpoint_dir``.

        Pins the compacted version on first start and reads it along with all other small files, existing and
        future. Later compactions are ignored, as the stream reads their rows from the original small files.
        """
        self.require(spark)
        pinned_version_path = StoragePath(
            spark, f"{checkpoint_dir}/compacted_at_start.json"
        )
        if not pinned_version_path.exists():
            pinned_version_path.write_json(
                asdict(self.compacted(spark).current() or TableVersion({}, {}))
            )
        version = TableVersion(**pinned_version_path.read_json())
        streams = {
            name: table.follow(spark, with_file=bool(version.notes))
            for name, table in self._appended
        }
        dfs = [self._uncovered(df, name, version) for name, df in streams.items()]
        if version.folders:
            pattern = build_glob_pattern(self.compacted_path, version.folders.values())
            dfs.append(
                create_file_stream_reader(spark).load(
                    pattern, "parquet", schemas.BRONZE_SCHEMA, recursiveFileLookup=True
                )
            )
        return reduce(
            DataFrame.unionByName,
            (df.select(*schemas.BRONZE_SCHEMA.names) for df in dfs),
        )

    def require(self, spark: SparkSession) -> None:
        if not (self._existing(spark) or self.compacted(spark).exists()):
            raise FileNotFoundError(f"no Bronze table at {self.streamed.path}")

    def new_files(
        self, spark: SparkSession, version: TableVersion
    ) -> dict[str, list[str]]:
        """Return the paths of small files not compacted into ``version``, keyed by source."""
        paths_by_source = {}
        for name, table in self._existing(spark).items():
            listing_df = _build_file_listing(
                spark, {name: list(map(unquote, table.read(spark).inputFiles()))}
            )
            paths_by_source[name] = [
                row.path for row in self._uncovered(listing_df, name, version).collect()
            ]
        return {name: paths for name, paths in paths_by_source.items() if paths}

    def rows_in(
        self, spark: SparkSession, files: dict[str, list[str]]
    ) -> list[DataFrame]:
        formats = {name: table.file_format for name, table in self._appended}
        return [
            spark.read.load(paths, formats[name], schemas.BRONZE_SCHEMA)
            for name, paths in files.items()
        ]

    def notes_covering(
        self, spark: SparkSession, files: dict[str, list[str]], version: TableVersion
    ) -> dict:
        """Write a manifest of ``files`` plus those already in ``version``, and return the next version's metadata."""
        manifest_df = _build_file_listing(spark, files).drop("path")
        manifest_dir = UniqueFolder(spark, self.compacted_path, "files")
        if _COMPACTED_FILES in version.notes:
            manifest_df = manifest_df.unionByName(self._covered(spark, version))
        manifest_df.hint("rebalance").write.parquet(str(manifest_dir))
        return {_COMPACTED_FILES: manifest_dir.name}

    @property
    def _appended(self) -> list[tuple[str, FileTable]]:
        return [("streamed", self.streamed), ("backfilled", self.backfilled)]

    def _existing(self, spark: SparkSession) -> dict[str, FileTable]:
        return {name: table for name, table in self._appended if table.exists(spark)}

    def _covered(self, spark: SparkSession, version: TableVersion) -> DataFrame:
        if _COMPACTED_FILES not in version.notes:
            raise ValueError(
                f"{self.compacted_path} does not name the files that it covers"
            )
        manifest_path = f"{self.compacted_path}/{version.notes[_COMPACTED_FILES]}"
        return spark.read.schema("folder string, file string").parquet(manifest_path)

    def _uncovered(
        self, df: DataFrame, source_name: str, version: TableVersion
    ) -> DataFrame:
        if not version.notes:
            return df
        manifest_df = self._covered(df.sparkSession, version).filter(
            F.col("folder") == source_name
        )
        return df.join(manifest_df.select("file"), "file", "left_anti")


def _build_file_listing(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [
        {"folder": source_name, "path": path}
        for source_name, paths in files.items()
        for path in paths
    ]
    listing_df = spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"folder": pa.string(), "path": pa.string()})
        )
    )
    return listing_df.withColumn("file", F.substring_index("path", "/", -1))
