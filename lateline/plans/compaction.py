"""Compact small Bronze files into larger ones, partitioned by arrival date."""

import logging
import math
from collections import Counter
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lateline import schemas
from lateline.functions.ratios import integer_divide
from lateline.plans.loads import LoadMismatch
from lateline.session import CONCURRENT_WRITER_SETTINGS, with_settings
from lateline.sources.bronze import BronzeTable
from lateline.sources.files import StoragePath
from lateline.sources.versioned import TableVersion, VersionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Adjacent rows compress well together, so they are distributed round-robin to output files in runs of up to this length.
_MAX_RUN_LENGTH = 1024
_RUNS_PER_FILE = 8
_CORRECTIONS = 2
_ROWS_PER_SORT = 500_000


@dataclass(frozen=True)
class _PartitionFiles:
    """Total size and count of the files that a single write produced in one date partition."""

    folder: str
    size: int
    files: int

    @property
    def day(self) -> str:
        return _day_of(self.folder)


def compact_bronze(
    spark: SparkSession, bronze: BronzeTable, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact the files that no previous run has processed, and return their row count.

    Previously compacted files are rewritten only if they are undersized and belong to the same dates. A date that fits
    the target size becomes one file. The files are replaced atomically, after row counts are reconciled for each date.
    """
    bronze.require(spark)
    table = bronze.compacted(spark)
    version = table.current() or TableVersion(schemas.BRONZE_SCHEMA.jsonValue(), {})
    new_files = bronze.new_files(spark, version)
    if not new_files:
        table.create(schemas.BRONZE_SCHEMA)
        return 0

    new_dfs = bronze.rows_in(spark, new_files)
    new_counts, new_sizes = _measure_rows_and_bytes_per_day(new_dfs)
    existing_parts = _collect_file_stats(
        spark,
        table,
        [folder for folder in version.folders.values() if _day_of(folder) in new_sizes],
    )
    total_sizes = new_sizes + _sum_bytes_per_day(existing_parts)
    undersized = [
        part
        for part in existing_parts
        if total_sizes[part.day] <= 2 * target_bytes
        or _has_small_files(part, target_bytes)
    ]
    undersized_df = table.read([part.folder for part in undersized], version)
    expected_counts = new_counts + _count_rows_per_day(undersized_df)

    combined_df = reduce(DataFrame.unionByName, new_dfs, undersized_df)
    parts = _write_with_target_size(
        table,
        combined_df,
        expected_counts,
        new_sizes + _sum_bytes_per_day(undersized),
        target_bytes,
    )
    if (
        actual_counts := _count_rows_per_day(_read_partitions(table, parts))
    ) != expected_counts:
        raise LoadMismatch(
            f"the compaction into {table} wrote {dict(actual_counts)} instead of {dict(expected_counts)}"
        )
    draft = replace(version, folders={part.folder: part.folder for part in parts})
    table.commit(
        draft,
        [part.folder for part in undersized],
        bronze.notes_covering(spark, new_files, version),
    )
    log.info(
        "compacted %d new rows into %d files",
        new_counts.total(),
        sum(part.files for part in parts),
    )
    return new_counts.total()


def describe_compacted(compacted_df: DataFrame) -> DataFrame:
    """Return the row count, distinct trip count, total delay and data file count for each arrival date."""
    with_file_df = compacted_df.withColumn("file", F.input_file_name())
    return with_file_df.groupBy(_day().alias("arrival_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trip_id").alias("trips"),
        F.sum("delay_seconds").alias("delay_seconds_sum"),
        F.count_distinct("file").alias("file_count"),
    )


def _day() -> Column:
    return F.col("kafka_timestamp").cast("date").alias("day")


def _day_of(folder: str) -> str:
    return folder.rpartition("=")[2]


def _count_rows_per_day(rows: DataFrame) -> Counter:
    return Counter(
        {str(day): count for day, count in rows.groupBy(_day()).count().collect()}
    )


def _sum_bytes_per_day(parts: list[_PartitionFiles]) -> Counter:
    return sum((Counter({part.day: part.size}) for part in parts), Counter())


def _measure_rows_and_bytes_per_day(
    folders: list[DataFrame],
) -> tuple[Counter, Counter]:
    """Return row counts and estimated bytes per date, prorating each file's size across its dates by row count."""
    metadata_dfs = (
        df.select(_day(), "_metadata.file_path", "_metadata.file_size")
        for df in folders
    )
    counts_df = (
        reduce(DataFrame.union, metadata_dfs)
        .groupBy("file_path", "file_size", "day")
        .count()
    )
    prorated_bytes = (
        F.col("file_size")
        * F.col("count")
        / F.sum("count").over(Window.partitionBy("file_path"))
    )
    daily_stats = (
        counts_df.withColumn("bytes", prorated_bytes)
        .groupBy("day")
        .agg(F.sum("count"), F.sum("bytes"))
        .collect()
    )
    return Counter({str(day): count for day, count, _ in daily_stats}), Counter(
        {str(day): size for day, _, size in daily_stats}
    )


def _write_with_target_size(
    table: VersionedTable, rows: DataFrame, counts: Counter, sizes: Counter, target: int
) -> list[_PartitionFiles]:
    """Write the rows, retrying dates that miss the target file size, since compression is only known after a write."""
    accepted_parts, off_target_parts = [], []
    for _ in range(1 + _CORRECTIONS):
        if sizes:
            repartitioned_df = _repartition_for_write(
                rows,
                counts,
                {day: math.ceil(size / target) for day, size in sizes.items()},
            )
            with with_settings(rows.sparkSession, CONCURRENT_WRITER_SETTINGS):
                draft = table.draft(repartitioned_df)
            parts = _collect_file_stats(
                rows.sparkSession, table, list(draft.folders.values())
            )
            off_target_parts = [
                part for part in parts if _misses_target_size(part, target)
            ]
            accepted_parts += [
                part for part in parts if not _misses_target_size(part, target)
            ]
            rows, sizes = _read_partitions(table, off_target_parts), _sum_bytes_per_day(
                off_target_parts
            )
    return accepted_parts + off_target_parts


def _has_small_files(part: _PartitionFiles, target: int) -> bool:
    return part.size / part.files <= target / 2


def _misses_target_size(part: _PartitionFiles, target: int) -> bool:
    return part.size / part.files > 1.5 * target or (
        part.files > 1 and _has_small_files(part, target)
    )


def _collect_file_stats(
    spark: SparkSession, table: VersionedTable, folders: list[str]
) -> list[_PartitionFiles]:
    sizes_by_folder = {
        folder: StoragePath(spark, f"{table}/{folder}").file_sizes()
        for folder in folders
    }
    return [
        _PartitionFiles(folder, sum(sizes), len(sizes))
        for folder, sizes in sizes_by_folder.items()
    ]


def _read_partitions(table: VersionedTable, parts: list[_PartitionFiles]) -> DataFrame:
    return table.read(
        version=TableVersion(
            schemas.BRONZE_SCHEMA.jsonValue(),
            {part.folder: part.folder for part in parts},
        )
    )


def _repartition_for_write(
    rows: DataFrame, counts: Counter, files_per_day: dict[str, int]
) -> DataFrame:
    """Repartition to one task per output file, so the files of a high-volume date are written in parallel.

    Rows take many times more space in memory than on disk. Rows for large files are therefore pre-sorted in time
    ranges with a bounded row count, and the write task just streams those ranges in the order they arrive.
    """

    def lookup_by_day(values: list[int]) -> Column:
        return F.map_from_arrays(
            F.lit(list(files_per_day)).cast("array<date>"), F.lit(values)
        )[_day()]

    run_lengths = [
        min(_MAX_RUN_LENGTH, 1 + counts[day] // (num_files * _RUNS_PER_FILE))
        for day, num_files in files_per_day.items()
    ]
    # Scan order is deterministic, so a retried task assigns its rows to the same partitions.
    run_id = (
        integer_divide(F.monotonically_increasing_id(), lookup_by_day(run_lengths))
        + F.spark_partition_id()
    )
    *task_offsets, num_tasks = 0, *accumulate(files_per_day.values())
    task_id = (
        lookup_by_day(task_offsets)
        + F.pmod(run_id, lookup_by_day(list(files_per_day.values())))
    ).cast("int")
    assigned_df = rows.withColumns({"task": task_id, "run": run_id})
    columns = schemas.BRONZE_SCHEMA.names
    if all(
        counts[day] <= num_files * _ROWS_PER_SORT
        for day, num_files in files_per_day.items()
    ):
        return (
            assigned_df.repartitionById(num_tasks, "task")
            .select(*columns)
            .sortWithinPartitions("kafka_timestamp")
        )
    num_ranges = math.ceil(sum(counts[day] for day in files_per_day) / _ROWS_PER_SORT)
    range_keys = ("task", "kafka_timestamp", "run")
    sorted_df = assigned_df.repartitionByRange(
        num_ranges, *range_keys
    ).sortWithinPartitions("kafka_timestamp")
    return sorted_df.repartitionById(num_tasks, "task").select(*columns)
