"""Decode binary feed snapshots and flatten them into one record per trip and stop."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from lateline import schemas
from lateline.functions.times import format_micros
from lateline.operators import feed_wire

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(feed_wire)


def decode_snapshots(
    snapshots: DataFrame, entities: ArrayType = schemas.ENTITIES
) -> DataFrame:
    """Replace ``content`` with ``status``, ``decode_error``, ``feed_timestamp`` and the nested ``entity`` array.

    The status is ``missing`` for null, ``empty`` for zero bytes, ``corrupt`` if the full payload is not a valid
    feed, and otherwise ``ok``. Only ``ok`` snapshots have entities, and a bad snapshot never affects others.
    Spark cannot prune fields inside the decoder, so pass a narrower ``entities`` type if only a few are needed.
    """
    passthrough_fields = [
        field for field in snapshots.schema if field.name != "content"
    ]
    schema = StructType(passthrough_fields + schemas.DECODE_OUTCOME.fields).add(
        "entity", entities
    )
    return snapshots.mapInArrow(
        partial(feed_wire.decode_batches, entities=to_arrow_type(entities)), schema
    )


def failed_snapshots(decoded: DataFrame) -> DataFrame:
    """Return the snapshots that failed to decode, with the reason and the source file path, if any."""
    if "path" not in decoded.columns:
        decoded = decoded.withColumn("path", F.lit(None).cast("string"))
    return decoded.where(F.col("status") != feed_wire.OK).select(
        *schemas.FAILED_SNAPSHOT.names
    )


def describe_snapshots(decoded: DataFrame) -> DataFrame:
    """Return each snapshot's status and summary metrics. The metrics are null unless the status is ``ok``."""
    trips = F.array_compact(F.col("entity.trip_update"))
    stops = F.flatten(F.col("trips.stop_time_update"))
    delays = F.array_compact(F.col("stops.arrival.delay"))
    return (
        decoded.withColumn("trips", trips)
        .withColumn("stops", stops)
        .select(
            "snapshot_id",
            "fetched_at",
            "status",
            "feed_timestamp",
            F.array_size("entity").cast("bigint").alias("entities"),
            F.array_size("trips").cast("bigint").alias("trip_updates"),
            F.array_size("stops").cast("bigint").alias("stop_updates"),
            _array_sum(delays).alias("arrival_delay_sum"),
        )
    )


def explode_stop_updates(feeds: DataFrame) -> DataFrame:
    """Explode ``entity`` into one row per stop update, with ``trip`` and ``stop`` structs and all other columns."""
    passthrough_cols = [name for name in feeds.columns if name != "entity"]
    updates = feeds.select(
        *passthrough_cols, F.explode("entity.trip_update").alias("update")
    )
    return updates.select(
        *passthrough_cols,
        "update.trip",
        F.explode("update.stop_time_update").alias("stop"),
    )


def flatten_feeds(feeds: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one six-field record per stop update, followed by any ``extra_cols`` from its feed.

    Unset fields get the protobuf defaults, so a stop without an arrival has a delay of 0. Departures are
    ignored. Records are not cleaned or deduplicated, and all records from a poll share its timestamp.
    """
    timestamped = feeds.withColumn(
        "ingested_at", format_micros(F.col("fetched_at"), "T")
    )
    return explode_stop_updates(timestamped).select(
        F.coalesce("trip.trip_id", F.lit("")).alias("trip_id"),
        F.coalesce("trip.route_id", F.lit("")).alias("route_id"),
        F.coalesce("stop.stop_id", F.lit("")).alias("stop_id"),
        F.coalesce("stop.stop_sequence", F.lit(0)).alias("stop_sequence"),
        F.coalesce("stop.arrival.delay", F.lit(0)).alias("delay_seconds"),
        "ingested_at",
        *extra_cols,
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
