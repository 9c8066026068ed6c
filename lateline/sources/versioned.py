"""A versioned Parquet table with atomic updates and snapshot reads.

Spark's built-in overwrite deletes the old files before the new ones are in place. Instead, an update here writes
its partitions to a new folder, then commits a small version file that maps each partition to its folder.
Readers use the latest version file. Only one writer at a time is supported.
"""

from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lateline.session import empty_dataframe
from lateline.sources.files import UniqueFolder, StoragePath

_UNPARTITIONED = ""
_NUM_BUCKETS = 32


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table version: its schema, the folder of each partition, and commit metadata."""

    schema: dict
    folders: dict[str, str]
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A versioned table, optionally partitioned by the date of the ``day_of`` column, which must not be null.

    An update rewrites only the affected partitions, which are identified by ISO date. A table without a time
    column can be hash-partitioned on ``bucket_of`` instead, in which case ``days`` refers to its buckets.
    A reader must finish within ``versions_kept`` updates, after which its files may be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_of: str | None = None,
        day_name: str = "day",
        versions_kept: int = 20,
        bucket_of: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._day_of, self._bucket_of = day_of, bucket_of
        self._day_name = "bucket" if bucket_of else day_name
        self._versions = StoragePath(spark, f"{path}/_versions")
        self._own_folders: list[UniqueFolder] = []
        self._recently_used: deque[set[str]] = deque(maxlen=versions_kept)
        self._number, self._version = 0, None

    def __str__(self) -> str:
        return self._path

    def current(self) -> TableVersion | None:
        """Return the latest committed version, if any. The files of older versions may have been pruned."""
        is_latest = (
            self._version_file(self._number).exists()
            and not self._version_file(self._number + 1).exists()
        )
        if not is_latest and (filenames := self._versions.names()):
            self._number = int(max(filenames).removesuffix(".json"))
            self._version = TableVersion(**self._version_file(self._number).read_json())
        return self._version

    def exists(self) -> bool:
        return self.current() is not None

    def notes(self) -> dict:
        """Return the commit metadata, such as which increments have been merged."""
        return version.notes if (version := self.current()) else {}

    def days(self) -> list[str]:
        return sorted(self._folders())

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(TableVersion(schema.jsonValue(), {}))

    def read(
        self, days: Collection[str] | None = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally limited to the given partitions."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no table at {self._path}")
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self._path}/{folder}"
            for day, folder in version.folders.items()
            if days is None or day in days
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self._spark, schema)
        )

    def draft(self, df: DataFrame) -> TableVersion:
        """Stage the rows without repartitioning them. They are not visible to readers until committed."""
        folder = UniqueFolder(self._spark, self._path, "rows")
        self._own_folders.append(folder)
        if not (self._day_of or self._bucket_of):
            df.write.parquet(str(folder))
            folders = {_UNPARTITIONED: folder.name}
        else:
            df.withColumn(self._day_name, self._day()).write.parquet(
                str(folder), partitionBy=self._day_name
            )
            folders = {
                name.partition("=")[2]: f"{folder.name}/{name}"
                for name in folder.names()
            }
        return TableVersion(df.schema.jsonValue(), folders)

    def commit(
        self,
        staged: TableVersion,
        days: Collection[str] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Atomically commit a staged version and its metadata, replacing the given partitions (all by default)."""
        retained = {
            day: folder
            for day, folder in self._folders().items()
            if days is not None and day not in days
        }
        version = TableVersion(
            staged.schema, retained | staged.folders, self.notes() | (notes or {})
        )
        self._version_file(self._number + 1).write_json(asdict(version))
        self._number, self._version = self._number + 1, version
        self._discard_superseded()

    def replace(
        self,
        df: DataFrame,
        days: Collection[str] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Stage and commit the rows, overwriting the given partitions (all by default)."""
        self.commit(self.draft(self._balanced(df)), days, notes)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> list[str]:
        """Merge changes and return the affected partitions. Existing ones become ``merge_fn(existing, changes)``.

        The changes are computed once, and new partitions are also written only once.
        """
        staged = self.draft(self._balanced(changes_df))
        days = sorted(staged.folders)
        if overlapping := staged.folders.keys() & self._folders():
            merged = self.draft(
                self._balanced(
                    merge_fn(self.read(overlapping), self.read(overlapping, staged))
                )
            )
            new_folders = {
                day: folder
                for day, folder in staged.folders.items()
                if day not in overlapping
            }
            staged = TableVersion(staged.schema, new_folders | merged.folders)
        self.commit(staged, days, notes)
        return days

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> list[str]:
        """Upsert rows by their non-null keys. A change that does not satisfy ``keep`` deletes the matching row."""
        if keep is not None:
            # Skip deletes for partitions that do not exist. Coalescing null stops the optimizer from simplifying
            # an upstream outer join, which could leave the micro-batch unread.
            changes_df = changes_df.filter(
                F.coalesce(keep, F.lit(False)) | self._day().isin(self.days())
            )

        def apply_changes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            upserts_df = source_df if keep is None else source_df.filter(keep)
            return upserts_df.unionByName(
                target_df.join(source_df, list(keys), "left_anti")
            )

        return self.merge(changes_df, apply_changes)

    def _day(self) -> Column:
        if self._bucket_of:
            return F.pmod(F.xxhash64(self._bucket_of), F.lit(_NUM_BUCKETS)).cast(
                "string"
            )
        return (
            F.col(self._day_of).cast("date").cast("string")
            if self._day_of
            else F.lit(_UNPARTITIONED)
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
        if not (self._day_of or self._bucket_of):
            return df
        return (
            df.withColumn(self._day_name, self._day())
            .hint("rebalance", self._day_name)
            .drop(self._day_name)
        )

    def _folders(self) -> dict[str, str]:
        return version.folders if (version := self.current()) else {}

    def _version_file(self, version_number: int) -> StoragePath:
        return self._versions / f"{version_number:012d}.json"

    def _discard_superseded(self) -> None:
        """Clean up folders written by this instance that no recent version references."""
        self._recently_used.append(
            {folder.partition("/")[0] for folder in self._version.folders.values()}
        )
        referenced = set().union(*self._recently_used)
        for folder in [
            folder for folder in self._own_folders if folder.name not in referenced
        ]:
            folder.discard()
            self._own_folders.remove(folder)
