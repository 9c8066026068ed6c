"""Streams that read binary snapshots: the producer, and the backfill that bypasses the topic."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lateline import schemas
from lateline.operators.feed import (
    decode_snapshots,
    describe_snapshots,
    failed_snapshots,
    flatten_feeds,
)
from lateline.operators.feed_wire import OK
from lateline.operators.messages import categorize, encode_messages
from lateline.plans.lake import Lake
from lateline.sources.topic import Topic
from lateline.streaming.runner import get_idempotency_key, start_stream

log = logging.getLogger(__name__)


def start_producer(
    snapshots: DataFrame, topic: Topic, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Publish one JSON message for every trip and stop in a stream of snapshots."""

    def publish_batch(feeds_df: DataFrame, idempotency_key: str) -> None:
        topic.publish(encode_messages(flatten_feeds(feeds_df)), idempotency_key)

    topic.create(snapshots.sparkSession)
    return _start_snapshot_stream("producer", snapshots, publish_batch, lake, every)


def start_backfill(
    snapshots: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Load a stream of archived snapshots directly into Bronze, using the poll time as the arrival time.

    The checkpoint tracks processed files, so reloading an archive adds only new files.
    """

    def append_batch(feeds_df: DataFrame, idempotency_key: str) -> None:
        records_df = flatten_feeds(
            feeds_df, F.col("fetched_at").alias("kafka_timestamp")
        )
        lake.bronze.backfilled.append_once(categorize(records_df), idempotency_key)

    lake.bronze.backfilled.create(snapshots.sparkSession)
    return _start_snapshot_stream("backfill", snapshots, append_batch, lake, every)


def _start_snapshot_stream(
    job_name: str,
    snapshots: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    lake: Lake,
    every: str | None,
) -> StreamingQuery:
    """Decode each batch once, write the valid snapshots and record the failed ones in the quarantine table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = get_idempotency_key(batch_df, batch_id)
        # Batch size scales with the core count, so one partition per core produces well-sized files.
        num_partitions = batch_df.sparkSession.sparkContext.defaultParallelism
        decoded_df = decode_snapshots(
            batch_df.coalesce(num_partitions), schemas.ARRIVAL_DELAYS
        ).persist()
        try:
            write_batch(decoded_df, idempotency_key)
            metrics_df = describe_snapshots(decoded_df).agg(
                F.sum("stop_updates"), F.count_if(F.col("status") != OK)
            )
            num_records, num_failed = metrics_df.first()
            log.info(
                "%s batch %d: delivered %d records",
                job_name,
                batch_id,
                num_records or 0,
            )
            if num_failed:
                lake.failed_snapshots.append_once(
                    failed_snapshots(decoded_df), idempotency_key
                )
                log.warning(
                    "%s: %d bad snapshots are listed in %s",
                    job_name,
                    num_failed,
                    lake.failed_snapshots.path,
                )
        finally:
            decoded_df.unpersist()

    spark = snapshots.sparkSession
    lake.failed_snapshots.create(spark)
    return start_stream(
        spark,
        snapshots.writeStream.foreachBatch(process_batch),
        lake.progress(job_name),
        every,
    )
