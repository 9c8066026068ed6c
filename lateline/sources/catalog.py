"""Named tables and views in Spark's catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline import schemas
from lateline.sources.files import StoragePath


def quoted(name: str) -> str:
    """Quote and escape each part of a dotted identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _location_clause(spark: SparkSession, location: str | None) -> str:
    if location is None:
        return ""
    escaped = (
        StoragePath(spark, location)
        .absolute()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"


@dataclass(frozen=True)
class CatalogSchema:
    """A catalog schema. If ``location`` is set, each table is stored as Parquet in a subdirectory named after it."""

    name: str
    location: str | None = None

    def create(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} {_location_clause(spark, self.location)}"
        )

    def qualified(self, name: str) -> str:
        return quoted(f"{self.name}.{name}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.qualified(name))

    def declare_table(
        self,
        spark: SparkSession,
        name: str,
        columns_ddl: str = "",
        location: str | None = None,
    ) -> None:
        """Create the table if it does not exist, registering any data already at its location."""
        location = location or self._folder(spark, name)
        storage_clause = (
            f"USING parquet {_location_clause(spark, location)}" if location else ""
        )
        columns_clause = f"({columns_ddl})" if columns_ddl else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} {columns_clause} {storage_clause}"
        )

    def publish_table(self, df: DataFrame, name: str) -> None:
        """Create the table, or overwrite its schema and data."""
        table_path = self._folder(df.sparkSession, name)
        storage_options = (
            {"format": "parquet", "path": table_path} if table_path else {}
        )
        df.write.saveAsTable(self.qualified(name), mode="overwrite", **storage_options)

    def publish_view(self, spark: SparkSession, name: str, query: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _folder(self, spark: SparkSession, name: str) -> str | None:
        return (
            self.location and StoragePath(spark, f"{self.location}/{name}").absolute()
        )


@dataclass(frozen=True)
class WarehouseTable:
    """The SQL table that Silver is exported to. Column names are stored in uppercase and lowercased on read.

    For an external database, register it as a JDBC catalog in the session and pass one of its schemas.
    Executors then write their partitions over their own connections.
    """

    schema: CatalogSchema
    name: str = "observations"
    location: str | None = None

    @property
    def qualified_name(self) -> str:
        return self.schema.qualified(self.name)

    def create(self, spark: SparkSession) -> None:
        column_defs = (
            f"{field.name.upper()} {field.dataType.simpleString()}"
            for field in schemas.WAREHOUSE_SCHEMA
        )
        self.schema.create(spark)
        if (
            self.location
            and not (table_path := StoragePath(spark, self.location)).exists()
        ):
            table_path.make_folder()
        self.schema.declare_table(
            spark, self.name, ", ".join(column_defs), self.location
        )

    def attach(self, spark: SparkSession) -> None:
        """Register previously exported data in this session, for catalogs that do not persist across processes."""
        if spark.catalog.tableExists(self.qualified_name):
            return
        if not (self.location and StoragePath(spark, self.location).exists()):
            raise FileNotFoundError(
                f"nothing has been exported to {self.location or self.qualified_name}"
            )
        self.create(spark)

    def replace_rows(self, df: DataFrame) -> None:
        """Truncate and reload the table. It is not dropped, so its grants and views are preserved."""
        self.create(df.sparkSession)
        df.select(*schemas.WAREHOUSE_SCHEMA.names).write.insertInto(
            self.qualified_name, overwrite=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.table(self.qualified_name)
        return df.select(
            *(
                F.col(name.upper()).alias(name)
                for name in schemas.WAREHOUSE_SCHEMA.names
            )
        )
