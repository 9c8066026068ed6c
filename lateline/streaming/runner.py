"""Shared helpers for starting streams: checkpoint location, trigger and state store configuration."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lateline.session import with_settings

log = logging.getLogger(__name__)

BATCH_INTERVAL = "30 seconds"

_PROGRESS_LOG_INTERVAL_SECONDS = 10

# These streams never drop late rows, so state cannot be evicted. RocksDB keeps it on disk and off the heap,
# and changelog checkpointing saves only the changes from each batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start or resume a stream with trigger interval ``every``. If it is None, process the available data and stop.

    Explicit session settings override the defaults set here. Spark cannot adapt the number of state
    partitions to the data, so the default is one per core.
    """
    defaults = _STATE_STORE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with with_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_update_stream(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode stream that passes changed groups to ``write_batch``, which must consume every row."""

    def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams. The stateful part is already planned
        # at this point, and the write needs AQE to size its output files.
        with with_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_id)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        write_batch_with_aqe
    )
    return start_stream(aggregated_df.sparkSession, writer, checkpoint, every)


def monitor_stream(query: StreamingQuery) -> None:
    """Log batch progress until the query terminates. If the query fails, raise its exception."""
    last_logged_batch_id, is_terminated = -1, False
    while not is_terminated:
        is_terminated = query.awaitTermination(_PROGRESS_LOG_INTERVAL_SECONDS)
        for batch in query.recentProgress:
            if batch.batchId > last_logged_batch_id and batch.numInputRows:
                log.info(
                    "batch %d read %d rows in %d ms",
                    batch.batchId,
                    batch.numInputRows,
                    batch.batchDuration,
                )
                last_logged_batch_id = batch.batchId


def get_idempotency_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch key that is stable across retries and unique across streams."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"
