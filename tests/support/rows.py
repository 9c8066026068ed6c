"""Test data builders. Rows are dicts with defaults, so a test only specifies the relevant fields."""

import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lateline import schemas
from lateline.sources.file_table import FileTable

# A Monday morning.
START_TIME = datetime(2026, 5, 4, 8)


def time_at(minutes: float = 0, days: int = 0) -> datetime:
    """Return ``START_TIME`` plus the given offset."""
    return START_TIME + timedelta(days=days, minutes=minutes)


def categorize_delay(delay: int | None) -> str:
    if delay is None or delay > 900:
        return "severe"
    return "moderate" if delay > 300 else "minor" if delay > 0 else "on_time"


def record(
    delay=0, time=START_TIME, trip="T1", route="R1", stop="S1", sequence=1
) -> dict:
    """Build the six-field message payload. ``time`` is a datetime or an arbitrary string."""
    time_str = time.isoformat() if isinstance(time, datetime) else time
    return dict(
        zip(schemas.RECORD.names, (trip, route, stop, sequence, delay, time_str))
    )


def message(
    value: dict | bytes | None, message_id: int = 0, time: datetime = START_TIME
) -> dict:
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return {"message_id": message_id, "message_value": payload, "message_time": time}


def bronze_row(delay=0, time=START_TIME, arrived=START_TIME, **fields) -> dict:
    return record(delay, time, **fields) | {
        "kafka_timestamp": arrived,
        "delay_category": categorize_delay(delay),
    }


def silver_row(delay=0, time=START_TIME, **fields) -> dict:
    return record(delay, **fields) | {
        "delay_minutes": round(delay / 60, 2),
        "delay_category": categorize_delay(delay),
        "is_delayed": delay > 60,
        "ingested_at": time,
        "processed_at": time_at(days=365),
    }


def warehouse_row(delay=0, time=START_TIME, **fields) -> dict:
    row = silver_row(delay, time, **fields)
    return row | {
        name: str(row[name]) for name in ("is_delayed", "ingested_at", "processed_at")
    }


def planned_call(
    time=START_TIME,
    trip="T1",
    route="R1",
    stop="S1",
    sequence=1,
    service_date=START_TIME.date(),
) -> dict:
    return dict(
        zip(
            schemas.TIMETABLE_SCHEMA.names,
            (trip, service_date, route, sequence, stop, time),
        )
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_silver_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, schemas.SILVER_SCHEMA, rows)


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> None:
    """Write a Parquet file atomically, so a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(schema, rows), temp_path)
    temp_path.rename(path)


def append_file(table: FileTable, rows: list[dict]) -> None:
    """Append the rows to an unpartitioned table as one new file."""
    write_rows(Path(table.path) / f"{uuid.uuid4().hex}.parquet", table.schema, rows)


def _to_arrow_table(schema: StructType, rows: list[dict] | list[tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
