"""Shared CLI options and the context that resolves them to tables and topics."""

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lateline.plans.lake import Lake
from lateline.sources import dataset
from lateline.sources.archive import SnapshotArchive
from lateline.sources.topic import KafkaTopic, Topic
from lateline.streaming.runner import BATCH_INTERVAL


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_KEY_VALUE_ARGUMENT = dict(
    type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
)

# Each option group maps a flag to its ``add_argument`` keyword arguments.
SESSION_OPTIONS = {
    "--conf": dict(_KEY_VALUE_ARGUMENT, help="a Spark setting; may be repeated")
}
LAKE_OPTIONS = {
    "--lake": dict(
        required=True,
        metavar="DIR",
        help="the folder that holds all tables and saved progress",
    ),
    "--format": dict(
        choices=dataset.FORMATS,
        help="that of Bronze and Silver (default: the lake's, or parquet)",
    ),
    "--warehouse-schema": dict(
        default=Lake.warehouse_schema,
        metavar="NAME",
        help="the warehouse table's schema",
    ),
    "--gold-schema": dict(
        default=Lake.gold_schema,
        metavar="NAME",
        help="the schema of the view and the marts",
    ),
}
SOURCE_OPTIONS = {
    "--source": dict(
        metavar="DIR", help="read the input from this data folder and not from the lake"
    )
}
ARCHIVE_OPTIONS = {
    "--archive": dict(
        metavar="DIR", help="read raw snapshot files and not the snapshot table"
    )
}
KAFKA_OPTIONS = {
    "--kafka": dict(
        metavar="SERVERS", help="use a topic on these brokers and not a folder"
    ),
    "--topic": dict(
        default="observations",
        help="the name of the Kafka topic (default: %(default)s)",
    ),
    "--kafka-option": dict(
        _KEY_VALUE_ARGUMENT,
        help="an option of Spark's Kafka connector; may be repeated",
    ),
}
TRIGGER_OPTIONS = {
    "--every": dict(
        default=BATCH_INTERVAL,
        metavar="INTERVAL",
        help="time between batches (default: %(default)s)",
    ),
    "--drain": dict(action="store_true", help="process the backlog and end"),
}
OUTPUT_OPTIONS = {
    "--output": dict(
        metavar="DIR", help="write all rows to this new folder and print none"
    ),
    "--output-format": dict(
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="(default: %(default)s)",
    ),
    "--rows": dict(
        type=int, default=20, help="how many rows to print (default: %(default)s)"
    ),
}


@dataclass(frozen=True)
class Context:
    """A command's Spark session and parsed options. Each member requires the corresponding option group."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def lake(self) -> Lake:
        options = self.options
        return Lake(
            options.lake,
            options.warehouse_schema.strip(),
            options.gold_schema.strip(),
            options.format,
        )

    @property
    def source(self) -> Lake:
        return Lake(self.options.source) if self.options.source else self.lake

    @property
    def every(self) -> str | None:
        return None if self.options.drain else self.options.every

    def snapshots(self) -> DataFrame:
        """Return a stream of landed feed snapshots."""
        archive = self.options.archive
        return (
            SnapshotArchive(archive) if archive else dataset.snapshots(self.source.root)
        ).stream(self.spark)

    def silver(self) -> DataFrame:
        return self.source.silver.read(self.spark)

    def topic(self, fallback_lake: Lake) -> Topic:
        """Return the Kafka topic if configured, otherwise the given lake's file-based topic."""
        if self.options.kafka:
            return KafkaTopic(
                self.options.kafka, self.options.topic, dict(self.options.kafka_option)
            )
        return fallback_lake.topic

    def messages(self) -> DataFrame:
        """Return a stream of the topic's messages. The lake's own topic can be streamed while still empty."""
        topic = self.topic(self.source)
        if not self.options.source:
            topic.create(self.spark)
        return topic.stream(self.spark)

    def emit(self, df: DataFrame) -> None:
        """Print the first rows, or write all rows to the output directory, which must not already exist."""
        if self.options.output:
            df.write.save(self.options.output, self.options.output_format, header=True)
        else:
            df.show(self.options.rows, truncate=False)
