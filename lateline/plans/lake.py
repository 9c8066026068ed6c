"""Storage layout for the lake's tables and checkpoints."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lateline import schemas
from lateline.sources import dataset
from lateline.sources.bronze import BronzeTable
from lateline.sources.catalog import CatalogSchema, WarehouseTable
from lateline.sources.file_table import FileTable
from lateline.sources.scratch import create_scratch_folder
from lateline.sources.topic import FolderTopic
from lateline.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Lake:
    """All tables of one deployment, under a single root folder on shared storage.

    ``warehouse_schema`` and ``gold_schema`` are schema names in the catalog. A two-part name, such as
    ``dwh.transit``, refers to another catalog in the session, which then manages storage for those tables.
    ``table_format`` applies to Bronze and Silver. It defaults to their existing format, or to Parquet for a new lake.
    """

    root: str
    warehouse_schema: str = "warehouse"
    gold_schema: str = "gold"
    table_format: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, table_format: str = "parquet") -> "Lake":
        """Create an empty lake in the cluster's shared folder, with schema names unique to this run."""
        folder = create_scratch_folder(spark, "lake")
        prefix = folder.name.replace("-", "_")
        return cls(str(folder), f"{prefix}_warehouse", f"{prefix}_gold", table_format)

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(dataset.messages(self.root).path)

    @property
    def bronze(self) -> BronzeTable:
        return dataset.bronze(self.root, self.table_format)

    @property
    def silver(self) -> FileTable:
        return dataset.silver(self.root, self.table_format)

    @property
    def warehouse(self) -> WarehouseTable:
        schema = self._schema(self.warehouse_schema)
        return WarehouseTable(
            schema,
            location=dataset.warehouse(self.root).path if schema.location else None,
        )

    @property
    def gold(self) -> CatalogSchema:
        return self._schema(self.gold_schema)

    @property
    def failed_snapshots(self) -> FileTable:
        return FileTable(self.path("quarantine/snapshots"), schemas.FAILED_SNAPSHOT)

    @property
    def faulty_messages(self) -> FileTable:
        return FileTable(
            self.path("quarantine/messages"), schemas.INVALID_MESSAGE_SCHEMA
        )

    @property
    def rejected_rows(self) -> FileTable:
        return FileTable(
            self.path("quarantine/observations"), schemas.REJECTED_ROW_SCHEMA
        )

    @property
    def live_silver(self) -> FileTable:
        return dataset.silver(
            self.path("live"),
            self.table_format or dataset.detect_storage_format(self.root),
        )

    @property
    def unique_records(self) -> FileTable:
        return FileTable(
            self.path("live/unique_records"), schemas.HOURLY_RECORD, ("poll_hour",)
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.path(f"progress/{stream_name}")

    def model(self, name: str) -> str:
        """Return the folder for a model's trained versions, of which the latest is used."""
        return self.path(f"models/{name}")

    def backtest(self, name: str) -> str:
        """Return the folder for model versions trained only for backtesting."""
        return self.path(f"backtests/{name}")

    def maintained(
        self, spark: SparkSession, name: str, **partitioning: str
    ) -> VersionedTable:
        """Return a table maintained by a merge or a live view. Only the writer needs to specify partitioning."""
        return VersionedTable(spark, self.path(f"maintained/{name}"), **partitioning)

    def _schema(self, name: str) -> CatalogSchema:
        return CatalogSchema(
            name, None if "." in name else self.path(f"schemas/{name}")
        )
