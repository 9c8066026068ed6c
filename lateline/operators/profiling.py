"""Data profiling for a layer: row counts, category and delay distributions, and column statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The rank error of a quartile is at most the row count divided by this value.
_QUARTILE_ACCURACY = 20_000


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows. There is no sort, so Spark reads only as much as it needs."""
    return df.limit(num_rows)


def count_by_category(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per layer and stored category. ``place`` is 1 for a layer's most frequent category."""
    tagged_dfs = [
        df.select(F.lit(name).alias("layer"), "delay_category")
        for name, df in layers.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("layer", "delay_category")
        .agg(F.count("*").alias("row_count"))
    )
    rank_window = Window.partitionBy("layer").orderBy(
        F.desc("row_count"), F.asc_nulls_last("delay_category")
    )
    return counts.withColumn("place", F.row_number().over(rank_window)).orderBy(
        "layer", "place"
    )


def count_by_delayed_flag(silver: DataFrame) -> DataFrame:
    """Count rows per ``is_delayed`` value."""
    return silver.groupBy("is_delayed").agg(F.count("*").alias("row_count"))


def compute_delay_quartiles(silver: DataFrame) -> DataFrame:
    """Return a single row with the row count and the ``quartile_aggregates``."""
    return silver.agg(F.count("*").alias("row_count"), *quartile_aggregates())


def quartile_aggregates() -> list[Column]:
    """Return aggregate expressions for the exact min and max and the approximate quartiles of ``delay_minutes``."""
    quartiles = F.percentile_approx(
        "delay_minutes", [0.25, 0.5, 0.75], _QUARTILE_ACCURACY
    )
    return [
        F.min("delay_minutes").alias("min_minutes"),
        *(
            quartiles[index].alias(f"p{percentile}_minutes")
            for index, percentile in enumerate((25, 50, 75))
        ),
        F.max("delay_minutes").alias("max_minutes"),
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null and exact distinct counts per column, plus the empty count and max length for string columns.

    A single scan counts every (column, value) pair, so a frequent value is shuffled only once per task.
    """
    unpivoted = df.select(*(F.col(name).cast("string") for name in df.columns)).unpivot(
        [], None, "column_name", "value"
    )
    # Add a zero-count null per column so that every column is reported even when the table is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value_counts = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )
    value, count = F.col("value"), F.col("count")
    is_string = F.col("column_name").isin(
        [field.name for field in df.schema if field.dataType == StringType()]
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.when(is_string, F.sum(F.when(value == "", count).otherwise(0))).alias(
            "empty_count"
        ),
        F.when(is_string, F.max(F.length(value))).alias("max_length"),
    )
