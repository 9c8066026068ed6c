"""Data quality checks: failing-row queries, summary reports and source-to-target reconciliation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column of a table or view. ``values`` is the list for ``accepted_values``."""

    model: str
    column: str
    name: str
    severity: str = ERROR
    values: tuple = ()

    def __post_init__(self) -> None:
        if self.name not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES):
            raise ValueError(f"unknown check {self.name!r}")
        if self.severity not in (WARN, ERROR):
            raise ValueError(f"unknown severity {self.severity!r}")


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the null column's name prepended as ``column_name``."""
    null_conditions = [F.col(name).isNull() for name in columns]
    null_columns = F.array_compact(
        F.array(
            *(F.when(is_null, name) for is_null, name in zip(null_conditions, columns))
        )
    )
    return df.filter(reduce(lambda a, b: a | b, null_conditions)).select(
        F.explode(null_columns).alias("column_name"), "*"
    )


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``n_records`` count. Keys containing a null are ignored."""
    counts = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("n_records"))
    )
    return counts.filter(F.col("n_records") > 1)


def find_unaccepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return values outside the accepted list with their ``n_records`` count. Nulls are ignored."""
    return (
        df.filter(~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )


def build_check_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its ``failures`` count and a ``status``: pass, or its severity if it failed.

    Failures count null rows, distinct duplicated values or distinct unaccepted values. All ``not_null`` and
    ``accepted_values`` checks on a model share a single scan.
    """
    results = []
    for model in dict.fromkeys(check.model for check in checks):
        df, model_checks = models[model], [
            check for check in checks if check.model == model
        ]
        if failure_counts := {
            check: _failure_count(check)
            for check in model_checks
            if check.name != UNIQUE
        }:
            results.append(_aggregate_check_results(df, failure_counts))
        for check in model_checks:
            if check.name == UNIQUE:
                results.append(
                    _aggregate_check_results(
                        find_duplicate_keys(df, [check.column]), {check: F.count("*")}
                    )
                )
    status = F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
    return reduce(DataFrame.unionByName, results).withColumn("status", status)


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare source and target row counts, per ``delay_category`` and in total."""
    tagged_dfs = [
        df.select("delay_category", F.lit(is_source).alias("is_source"))
        for df, is_source in ((source, True), (target, False))
    ]
    category_counts = (
        DataFrame.unionByName(*tagged_dfs)
        .groupBy("delay_category")
        .agg(
            F.count_if("is_source").alias("source_rows"),
            F.count_if(~F.col("is_source")).alias("target_rows"),
        )
    )
    scoped = category_counts.withColumn(
        "scope", F.explode(F.array(F.lit("category"), F.lit("total")))
    )
    total_placeholder = source.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("scope")
    )
    counts = (
        scoped.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(
            "scope",
            F.when(F.col("scope") == "category", F.col("delay_category")).alias(
                "delay_category"
            ),
        )
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("source_rows", "target_rows")
            )
        )
    )
    return counts.withColumn(
        "counts_match", F.col("source_rows") == F.col("target_rows")
    )


def _failure_count(check: Check) -> Column:
    value = F.col(check.column)
    if check.name == NOT_NULL:
        return F.count_if(value.isNull())
    return F.count_distinct(F.when(~value.isin(*check.values), value))


def _aggregate_check_results(
    df: DataFrame, failure_counts: Mapping[Check, Column]
) -> DataFrame:
    outcomes = [
        F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            count.alias("failures"),
        )
        for check, count in failure_counts.items()
    ]
    return df.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))
