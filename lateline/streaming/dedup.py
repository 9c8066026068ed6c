"""Streaming deduplication with no limit on how late duplicates can arrive.

Without a watermark, Spark's state store would have to hold a second copy of every record on the executors.
The target table serves as the state instead. Duplicates share a poll time, so a batch only needs to read
the matching hourly partitions and shuffle the rows with matching poll times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lateline import schemas
from lateline.plans.lake import Lake
from lateline.sources.file_table import FileTable
from lateline.sources.files import StoragePath
from lateline.streaming.runner import get_idempotency_key, start_stream

UNIQUE_RECORDS = "unique_records"

# Number of hash partitions for records whose poll time cannot be parsed.
_UNDATED_BUCKETS = 32


def start_unique_records(
    bronze: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a Bronze stream, appending the first occurrence of each record."""
    spark = bronze.sparkSession
    table = lake.unique_records

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if not StoragePath(spark, table.path).is_empty():
                batch_df.persist()
            table.append_once(
                find_new_records(batch_df, table),
                get_idempotency_key(batch_df, batch_id),
            )
        finally:
            batch_df.unpersist()

    table.create(spark)
    writer = bronze.select(*schemas.RECORD.names).writeStream.foreachBatch(append_batch)
    return start_stream(spark, writer, lake.progress(UNIQUE_RECORDS), every)


def find_new_records(batch_df: DataFrame, table: FileTable) -> DataFrame:
    """Return the batch's distinct records that are not yet in the table, with their ``poll_hour`` partition.

    Uses a union and aggregation instead of a join, so duplicates are combined map-side before the shuffle.
    """
    columns = schemas.RECORD.names
    records_df = batch_df.select(*columns, F.lit(False).alias("is_stored"))
    if partition_paths := _list_matching_partitions(batch_df, table):
        polls_df = batch_df.select(F.col("ingested_at").alias("poll")).distinct()
        existing_df = batch_df.sparkSession.read.schema(schemas.RECORD).parquet(
            *partition_paths
        )
        existing_df = existing_df.join(
            polls_df, F.col("ingested_at").eqNullSafe(F.col("poll")), "left_semi"
        )
        records_df = records_df.unionByName(
            existing_df.withColumn("is_stored", F.lit(True))
        )
    new_df = (
        records_df.groupBy(*columns)
        .agg(F.max("is_stored").alias("is_stored"))
        .filter(~F.col("is_stored"))
    )
    return new_df.select(*columns, _poll_hour()).hint("rebalance", "poll_hour")


def _poll_hour() -> Column:
    """Build the partition key from the poll date and hour as written. It only needs to match across duplicates."""
    poll_ts = F.col("ingested_at").try_cast("timestamp_ntz")
    bucket = F.pmod(F.xxhash64(*schemas.RECORD.names), F.lit(_UNDATED_BUCKETS))
    hour = F.concat(
        poll_ts.cast("date").cast("string"),
        F.lit("T"),
        F.lpad(F.hour(poll_ts).cast("string"), 2, "0"),
    )
    return F.coalesce(hour, F.concat(F.lit("undated-"), bucket.cast("string"))).alias(
        "poll_hour"
    )


def _list_matching_partitions(batch_df: DataFrame, table: FileTable) -> list[str]:
    """Return the existing partition paths for the batch's hours. Explicit paths avoid listing the whole table."""
    root = StoragePath(batch_df.sparkSession, table.path)
    if root.is_empty():
        return []
    paths = (
        root / f"poll_hour={hour}"
        for (hour,) in batch_df.select(_poll_hour()).distinct().collect()
    )
    return [str(path) for path in paths if path.exists()]
