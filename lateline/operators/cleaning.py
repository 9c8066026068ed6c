"""Bronze-to-Silver transformations: validation, cleaning and reporting of rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateline import schemas
from lateline.functions.delays import DEFAULT_DELAY_RULES, DelayRules, to_minutes
from lateline.functions.identifiers import (
    has_ids,
    has_trip_id,
    normalize_route,
    normalize_stop,
)
from lateline.functions.times import parse_iso, utc_now

OBSERVATION_KEY = ("trip_id", "route_id", "stop_id", "stop_sequence", "ingested_at")


def is_valid_record(rules: DelayRules = DEFAULT_DELAY_RULES) -> Column:
    """Return whether a Bronze row is valid for Silver: it has all three IDs and a plausible delay."""
    return has_ids() & rules.is_plausible(F.col("delay_seconds"))


def to_silver(
    bronze: DataFrame,
    rules: DelayRules = DEFAULT_DELAY_RULES,
    processed_at: Column | None = None,
) -> DataFrame:
    """Return valid rows with normalized IDs, delay minutes, the delayed flag and parsed timestamps.

    Supports batch and streaming input. Duplicates and rows with an unparseable poll time are kept.
    ``processed_at`` defaults to the current time.
    """
    delay = F.col("delay_seconds")
    silver_cols = {
        "route_id": normalize_route(F.col("route_id")),
        "stop_id": normalize_stop(F.col("stop_id")),
        "delay_minutes": to_minutes(delay),
        "is_delayed": rules.is_delayed(delay),
        "ingested_at": parse_iso(F.col("ingested_at")),
        "processed_at": utc_now() if processed_at is None else processed_at,
    }
    return (
        bronze.filter(is_valid_record(rules))
        .withColumns(silver_cols)
        .select(*schemas.SILVER_SCHEMA.names)
    )


def rejected_rows(
    bronze: DataFrame, rules: DelayRules = DEFAULT_DELAY_RULES
) -> DataFrame:
    """Return the rows that ``to_silver`` drops, unchanged, each with the first ``reason`` that applies."""
    delay = F.col("delay_seconds")
    reasons = {f"null_{name}": F.col(name).isNull() for name in schemas.ID_COLUMNS} | {
        "null_delay": delay.isNull(),
        "too_early": delay < rules.earliest,
        "too_late": delay > rules.latest,
    }
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in reasons.items())
    )
    return bronze.filter(delay.isNull() | ~is_valid_record(rules)).withColumn(
        "reason", reason
    )


def find_derived_column_mismatches(
    staged: DataFrame, rules: DelayRules = DEFAULT_DELAY_RULES
) -> DataFrame:
    """Return stored minutes, categories and flags that are inconsistent with ``delay_seconds``, with row counts.

    The marts do not recompute these columns, so a load with different thresholds or a corrupt value would
    otherwise go unnoticed.
    """
    delay = F.col("delay_seconds")
    expected = {
        "delay_minutes": to_minutes(delay),
        "delay_category": rules.category(delay),
        "is_delayed": rules.is_delayed(delay),
    }
    mismatch_exprs = [
        F.when(
            ~F.col(name).eqNullSafe(value),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("stored_value"),
                value.cast("string").alias("expected_value"),
            ),
        )
        for name, value in expected.items()
    ]
    mismatches = staged.filter(delay.isNotNull()).select(
        F.inline(F.array_compact(F.array(*mismatch_exprs)))
    )
    return mismatches.groupBy(*mismatches.columns).agg(F.count("*").alias("n_records"))


def count_rows_after_each_rule(
    bronze: DataFrame, rules: DelayRules = DEFAULT_DELAY_RULES
) -> DataFrame:
    """Count the rows retained and dropped by each validation rule between Bronze and staging."""
    layer_filters = {
        "bronze": F.lit(True),
        "with_ids": has_ids(),
        "silver": is_valid_record(rules),
        "staging": is_valid_record(rules) & has_trip_id(),
    }
    layers = list(layer_filters)
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(layer).alias("layer"),
            F.col(layer).alias("row_count"),
            (F.col(prev_layer) - F.col(layer)).alias("dropped_rows"),
        )
        for step, (prev_layer, layer) in enumerate(
            zip(layers[:1] + layers, layers), start=1
        )
    ]
    counts = bronze.agg(
        *(
            F.count_if(condition).alias(layer)
            for layer, condition in layer_filters.items()
        )
    )
    return counts.select(F.inline(F.array(*steps)))


def deduplicate_observations(bronze: DataFrame) -> DataFrame:
    """Keep the earliest record per observation key, with the number of copies and whether their delays conflict.

    Ties on ``kafka_timestamp`` go to the largest delay, with null delays last.
    """
    delay = F.col("delay_seconds")
    sort_key = F.struct("kafka_timestamp", delay.isNull(), -delay.cast("bigint"), delay)
    earliest = F.min(sort_key)
    return bronze.groupBy(*OBSERVATION_KEY).agg(
        earliest["delay_seconds"].alias("delay_seconds"),
        earliest["kafka_timestamp"].alias("kafka_timestamp"),
        F.count("*").alias("copies"),
        (~F.min(delay).eqNullSafe(F.max(delay))).alias("conflicting"),
    )
