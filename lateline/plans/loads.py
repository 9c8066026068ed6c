"""Full loads from Bronze to Silver and from Silver to the warehouse. Both read back their output to verify it."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lateline.functions.delays import CATEGORIES, DEFAULT_DELAY_RULES, DelayRules
from lateline.operators.checks import reconcile
from lateline.operators.cleaning import to_silver
from lateline.operators.profiling import quartile_aggregates
from lateline.operators.staging import to_export
from lateline.sources.catalog import WarehouseTable
from lateline.sources.file_table import FileTable

log = logging.getLogger(__name__)

_MAX_REPORTED_MISMATCHES = 20


class LoadMismatch(RuntimeError):
    """Raised when a table's row counts do not match what was written to it."""


@dataclass(frozen=True)
class SilverReport:
    """Input and output metrics for a Silver rebuild. Unknown categories are grouped under ``other``."""

    bronze_rows: int
    bronze_by_category: dict[str, int]
    silver_rows: int
    silver_by_category: dict[str, int]
    silver_by_delayed: dict[bool, int]
    minute_quartiles: dict[str, float | None]


def rebuild_silver(
    bronze_df: DataFrame, silver: FileTable, rules: DelayRules = DEFAULT_DELAY_RULES
) -> SilverReport:
    """Overwrite Silver with the cleaned Bronze rows, verify the write and return metrics for both layers.

    Bronze is scanned once, with row counts observed before and after cleaning. The write needs no
    shuffle, so a skewed category is still written by all tasks. Readers see the old
    table until the new one is verified.
    """
    input_observation = Observation()
    output_observation = Observation()
    # Spark does not push column pruning below observe(), so drop the unused column first.
    cleaned_df = to_silver(
        bronze_df.drop("kafka_timestamp").observe(
            input_observation, *_category_count_aggregates()
        ),
        rules,
    )

    def verify_write(written_df: DataFrame) -> dict:
        profile_aggregates = [
            F.count_if("is_delayed").alias("delayed"),
            F.struct(*quartile_aggregates()).alias("quartiles"),
        ]
        metrics = (
            written_df.agg(*_category_count_aggregates(), *profile_aggregates)
            .first()
            .asDict(recursive=True)
        )
        _require_same_counts(metrics, output_observation.get, silver.path)
        return metrics

    silver_metrics = silver.overwrite(
        cleaned_df.observe(output_observation, *_category_count_aggregates()),
        verify_write,
    )
    report = SilverReport(
        bronze_rows=input_observation.get["rows"],
        bronze_by_category=_to_category_counts(input_observation.get),
        silver_rows=silver_metrics["rows"],
        silver_by_category=_to_category_counts(silver_metrics),
        silver_by_delayed={
            True: silver_metrics["delayed"],
            False: silver_metrics["rows"] - silver_metrics["delayed"],
        },
        minute_quartiles=silver_metrics["quartiles"],
    )
    log.info("rebuilt %s: %s", silver.path, report)
    return report


def reload_warehouse(silver_df: DataFrame, warehouse: WarehouseTable) -> int:
    """Overwrite the warehouse table with all Silver rows, verify the write and return the row count.

    Silver is scanned once, with row counts observed during the write.
    """
    write_observation = Observation()
    warehouse.replace_rows(
        to_export(silver_df).observe(write_observation, *_category_count_aggregates())
    )
    warehouse_metrics = (
        warehouse.read(silver_df.sparkSession)
        .agg(*_category_count_aggregates())
        .first()
        .asDict()
    )
    _require_same_counts(
        warehouse_metrics, write_observation.get, warehouse.qualified_name
    )
    log.info(
        "loaded %d rows into %s", warehouse_metrics["rows"], warehouse.qualified_name
    )
    return warehouse_metrics["rows"]


def verify_load(source_df: DataFrame, target_df: DataFrame, target_name: str) -> int:
    """Return the target row count, or raise ``LoadMismatch`` if total or per-category counts differ from the source."""
    summary_df = reconcile(source_df, target_df).filter(
        (F.col("scope") == "total") | ~F.col("counts_match")
    )
    total, *mismatches = summary_df.orderBy(F.desc("scope"), "delay_category").head(
        1 + _MAX_REPORTED_MISMATCHES
    )
    if mismatches:
        details = ", ".join(
            f"{row.delay_category!r}: {row.target_rows} of {row.source_rows}"
            for row in mismatches
        )
        raise LoadMismatch(
            f"{target_name} holds {total.target_rows} of {total.source_rows} rows ({details})"
        )
    return total.target_rows


def _require_same_counts(actual: dict, expected: dict, table_name: str) -> None:
    if _to_category_counts(actual) != _to_category_counts(expected):
        raise LoadMismatch(
            f"{table_name} got {_to_category_counts(actual)} instead of {_to_category_counts(expected)}"
        )


def _category_count_aggregates() -> list[Column]:
    category_counts = [
        F.count_if(F.col("delay_category") == name).alias(name) for name in CATEGORIES
    ]
    return [F.count("*").alias("rows"), *category_counts]


def _to_category_counts(metrics: dict) -> dict[str, int]:
    counts = {name: metrics[name] for name in CATEGORIES}
    other_count = metrics["rows"] - sum(counts.values())
    return counts | {"other": other_count} if other_count else counts
