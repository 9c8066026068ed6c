"""Reader for a directory of raw feed responses, written by a poller as one file per poll.

For files named ``<snapshot id>_<YYYYMMDD>T<HHMMSS>[.ffffff].pb``, the ID and UTC poll time come from the name.
Other files fall back to a hash of the path and the modification time, which can change when a file is copied.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline.functions.times import to_utc_ntz, parse_iso
from lateline.session import clone_session
from lateline.sources.file_table import create_file_stream_reader
from lateline.sources.files import StoragePath

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PARALLEL_LISTING_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)
# At or above this file size, the per-batch byte limit already keeps a batch within the file limit below.
_SMALL_FILE_BYTES = 256 * 1024
_BATCH_FILES_PER_CORE = 1024
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_NAME_PATTERN = (
    r"^.*/(-?\d+)_(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)\.pb$"
)


@dataclass(frozen=True)
class SnapshotArchive:
    """Reads snapshot files as ``snapshot_id, content, fetched_at, path``. Spark skips zero-byte files."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return _files_to_snapshots(
            spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        )

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream snapshots in a dedicated session that lists each batch's files with one task per core.

        Listing tasks return every file status to the driver, so batches of small files are limited by file count
        rather than bytes. On a mounted file system the driver can list them just as fast, so no tasks are launched.
        """
        num_cores = spark.sparkContext.defaultParallelism
        archive_dir = StoragePath(spark, self.path)
        if (
            not files_per_batch
            and (mean_size := archive_dir.mean_file_size())
            and mean_size < _SMALL_FILE_BYTES
        ):
            files_per_batch = _BATCH_FILES_PER_CORE * num_cores
        settings = {_LISTING_PARALLELISM_KEY: str(num_cores)}
        if files_per_batch and archive_dir.absolute().startswith("file:"):
            settings[_PARALLEL_LISTING_THRESHOLD_KEY] = str(files_per_batch)
        reader = create_file_stream_reader(
            clone_session(spark, settings), files_per_batch
        ).option("recursiveFileLookup", True)
        return _files_to_snapshots(reader.load(self.path, "binaryFile", _FILE_SCHEMA))


def _files_to_snapshots(files_df: DataFrame) -> DataFrame:
    parsed_id = F.regexp_extract("path", _FILE_NAME_PATTERN, 1).try_cast("bigint")
    parsed_time = parse_iso(
        F.regexp_replace("path", _FILE_NAME_PATTERN, "$2-$3-$4T$5:$6:$7")
    )
    return files_df.select(
        F.coalesce(parsed_id, F.xxhash64("path")).alias("snapshot_id"),
        "content",
        F.coalesce(parsed_time, to_utc_ntz(F.col("modificationTime"))).alias(
            "fetched_at"
        ),
        "path",
    )
