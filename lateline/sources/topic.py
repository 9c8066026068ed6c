"""The topic between the producer and the Bronze stream: Kafka, or a folder when no broker is available.

Both accept a ``message_value`` column and return ``message_id, message_value, message_time``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline import schemas
from lateline.functions.times import to_utc_ntz, utc_now
from lateline.sources.file_table import FileTable

_OFFSET_BITS = 48


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Publishing a batch is idempotent."""

    path: str

    @property
    def _table(self) -> FileTable:
        return FileTable(self.path, schemas.MESSAGE_SCHEMA)

    def create(self, spark: SparkSession) -> None:
        self._table.create(spark)

    def publish(self, messages: DataFrame, idempotency_key: str) -> None:
        enriched_df = messages.select(
            F.xxhash64(F.lit(idempotency_key), F.monotonically_increasing_id()).alias(
                "message_id"
            ),
            "message_value",
            utc_now().alias("message_time"),
        )
        self._table.append_once(enriched_df, idempotency_key)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._table.stream(spark)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self, spark: SparkSession) -> None:
        """Do nothing, since topics are created on the broker."""

    def publish(self, messages: DataFrame, idempotency_key: str) -> None:
        """Publish without message keys, so that even the busiest route is spread across all partitions."""
        values_df = messages.select(F.col("message_value").alias("value"))
        values_df.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return kafka_records_to_messages(
            spark.read.load(format="kafka", **self.subscription())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return kafka_records_to_messages(
            spark.readStream.load(format="kafka", **self.subscription())
        )

    def subscription(self) -> dict[str, str]:
        """Return the reader options. A stream without a checkpoint starts from the earliest offsets."""
        return self._options(subscribe=self.name, startingOffsets="earliest")

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving the ID from the partition and offset."""
    message_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records_df.select(
        message_id.alias("message_id"),
        F.col("value").alias("message_value"),
        to_utc_ntz(F.col("timestamp")).alias("message_time"),
    )
