"""Convert Silver to the warehouse schema and build the staging rows that every mart reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateline import schemas
from lateline.functions.times import format_micros

# The staging logic uses SQL strings because a catalog view can only be defined in SQL.
_STAGING_FILTER = "trip_id <> '' AND route_id IS NOT NULL AND stop_id IS NOT NULL"
_TIMESTAMP_PATTERN = r"^ *\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d*)? *$"
_PARSE_TIMESTAMP_SQL = (
    "CASE WHEN {column} RLIKE r'{shape}' THEN try_cast({column} AS TIMESTAMP_NTZ) END"
)
_CAST_EXPRS = {
    "is_delayed": "try_cast(is_delayed AS BOOLEAN)",
    "ingested_at": _PARSE_TIMESTAMP_SQL.format(
        column="ingested_at", shape=_TIMESTAMP_PATTERN
    ),
    "processed_at": _PARSE_TIMESTAMP_SQL.format(
        column="processed_at", shape=_TIMESTAMP_PATTERN
    ),
}
_SELECT_EXPRS = [
    f"{_CAST_EXPRS.get(name, name)} AS {name}"
    for name in schemas.WAREHOUSE_SCHEMA.names
]


def to_export(silver_df: DataFrame) -> DataFrame:
    """Convert Silver to the warehouse schema, with ``is_delayed`` (``True``/``False``) and timestamps as strings."""
    is_delayed = F.col("is_delayed")
    string_columns = {
        "is_delayed": F.when(is_delayed, "True").when(~is_delayed, "False"),
        "ingested_at": format_micros(F.col("ingested_at")),
        "processed_at": format_micros(F.col("processed_at")),
    }
    return silver_df.withColumns(string_columns).select(*schemas.WAREHOUSE_SCHEMA.names)


def stage_warehouse(warehouse_df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty trip ID and non-null route and stop IDs, and cast ``is_delayed`` and the timestamps.

    Unparseable strings, such as ``None`` or ``NaT``, become null and the row is kept.
    """
    return warehouse_df.filter(_STAGING_FILTER).selectExpr(*_SELECT_EXPRS)


def stage_silver(silver_df: DataFrame) -> DataFrame:
    """Return the staging rows directly from Silver, bypassing the warehouse."""
    return silver_df.filter(_STAGING_FILTER)


def build_staging_sql(quoted_table: str) -> str:
    """Return the view SQL that applies the ``stage_warehouse`` logic to the given table."""
    return (
        f"SELECT {', '.join(_SELECT_EXPRS)} FROM {quoted_table} WHERE {_STAGING_FILTER}"
    )
