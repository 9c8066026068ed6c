"""Proportional stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateline.functions.ratios import integer_divide
from lateline.operators.hot_groups import compute_band_offsets, make_group_splitter
from lateline.sources.scratch import as_scratch_table

_COPIES_PER_CHUNK = 65_536


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int = 10,
    seed: int = 0,
    rows_per_band: int = 200_000,
) -> DataFrame:
    """Sample ``1 / one_in`` of each stratum, rounded up or down, with at least one row per stratum.

    Uses systematic sampling: each stratum is ordered by a seeded hash, and every ``one_in``-th row is selected from
    a random offset. Its rows are equally likely to be selected, duplicates are sampled proportionally, and input
    order has no effect. Large strata are split into bands of about ``rows_per_band`` rows, sorted independently.
    """
    # xxhash64 skips nulls, so also hash each column's null indicator.
    row_hash = F.xxhash64(
        F.lit(seed), *df.columns, *(F.col(name).isNull() for name in df.columns)
    )
    hashed = df.withColumns({"stratum": F.struct(*strata), "draw": row_hash})
    with_parts = make_group_splitter(df, strata, rows_per_band)
    banded = (
        with_parts(hashed)
        .withColumn("band", F.pmod("draw", F.col("parts")))
        .drop("parts")
    )
    bands = as_scratch_table(compute_band_offsets(banded, ["stratum"], F.lit(1)))

    # Only heavily duplicated rows can make a band oversized, and only then is aggregating them worth a shuffle.
    if bands.filter(F.col("band_size") > 2 * rows_per_band).isEmpty():
        counted = banded.withColumn("copies", F.lit(1))
    else:
        counted = banded.groupBy(*banded.columns).agg(F.count("*").alias("copies"))

    band_window = Window.partitionBy("stratum", "band").orderBy("draw", *df.columns)
    step = F.least(F.lit(one_in), "group_size")
    offset = F.pmod(F.xxhash64(F.lit(seed), "stratum"), step) + F.col("before_band")
    end_position = offset + F.sum("copies").over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sample_count = integer_divide(end_position, step) - integer_divide(
        end_position - F.col("copies"), step
    )
    sampled = (
        counted.join(bands, ["stratum", "band"])
        .withColumn("taken", sample_count)
        .filter(F.col("taken") > 0)
    )
    return repeat_rows(sampled, "taken").select(*df.columns)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by its ``count_column`` value, exploding in chunks to keep array sizes bounded."""
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    chunks = df.withColumn(
        "remaining", F.explode(F.sequence(count_column, F.lit(1), -chunk_size))
    )
    return chunks.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("remaining", chunk_size)))
    ).select(*df.columns)
