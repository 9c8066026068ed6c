"""Data directory layout: one file or directory per layer, with a fixed name and its format as the suffix.

The named queries read this layout. Jobs write their layers under the same names, so a lake is also a data directory.
Bronze and Silver may use any of ``FORMATS``; the other layers are Parquet.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType

from lateline import schemas
from lateline.sources.bronze import BronzeTable
from lateline.sources.file_table import FileTable
from lateline.sources.files import StoragePath
from lateline.sources.silver import SilverTable

FORMATS = ("parquet", "orc", "avro", "delta")


def snapshots(data_dir: str) -> FileTable:
    """Return the table of raw binary feed responses."""
    return FileTable(f"{data_dir}/feed_snapshots.parquet", schemas.SNAPSHOT)


def feeds_table(data_dir: str, entities: ArrayType = schemas.ENTITIES) -> FileTable:
    """Return the table of decoded, nested feed responses. Only the fields in ``entities`` are read."""
    return FileTable(
        f"{data_dir}/decoded_feeds.parquet", schemas.decoded_feed(entities)
    )


def messages(data_dir: str) -> FileTable:
    """Return the table of JSON topic messages."""
    return FileTable(f"{data_dir}/topic_messages.parquet", schemas.MESSAGE_SCHEMA)


def detect_storage_format(data_dir: str) -> str:
    """Detect the storage format of Bronze and Silver, defaulting to Parquet if neither exists."""
    root = StoragePath(SparkSession.active(), data_dir)
    layers = (
        "bronze_observations",
        "bronze_backfilled",
        "silver_observations",
        "live/silver_observations",
    )
    detected_formats = [
        fmt
        for fmt in FORMATS
        if any((root / f"{layer}.{fmt}").exists() for layer in layers)
    ]
    if "delta" in detected_formats:
        return "delta"
    if len(detected_formats) > 1:
        raise ValueError(
            f"{data_dir} has layers in several formats: {', '.join(detected_formats)}"
        )
    return detected_formats[0] if detected_formats else FORMATS[0]


def bronze(data_dir: str, file_format: str | None = None) -> BronzeTable:
    """Return the table of raw observations. Files cannot be moved into a Delta table, so its backfills use Parquet."""
    file_format = file_format or detect_storage_format(data_dir)
    backfill_format = "parquet" if file_format == "delta" else file_format
    return BronzeTable(
        streamed=FileTable(
            f"{data_dir}/bronze_observations.{file_format}",
            schemas.BRONZE_SCHEMA,
            (),
            file_format,
        ),
        backfilled=FileTable(
            f"{data_dir}/bronze_backfilled.{backfill_format}",
            schemas.BRONZE_SCHEMA,
            (),
            backfill_format,
        ),
        compacted_path=f"{data_dir}/bronze_compacted",
    )


def silver(data_dir: str, file_format: str | None = None) -> FileTable:
    """Return the table of cleaned observations. Delta overwrites are already atomic, so Delta uses ``FileTable``."""
    file_format = file_format or detect_storage_format(data_dir)
    table_cls = FileTable if file_format == "delta" else SilverTable
    return table_cls(
        f"{data_dir}/silver_observations.{file_format}",
        schemas.SILVER_SCHEMA,
        ("delay_category",),
        file_format,
    )


def timetable_table(data_dir: str) -> FileTable:
    """Return the table of scheduled stops for every trip."""
    return FileTable(f"{data_dir}/timetable.parquet", schemas.TIMETABLE_SCHEMA)


def warehouse(data_dir: str) -> FileTable:
    """Return the table of warehouse data, with booleans and timestamps stored as strings."""
    return FileTable(
        f"{data_dir}/warehouse_observations.parquet", schemas.WAREHOUSE_SCHEMA
    )
