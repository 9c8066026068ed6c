"""Joins, ranks, quantiles and totals over skewed groups that may be far too large for one task.

A window function sends a whole group to one task. These operators split each group into buckets, aggregate
each bucket, and run the window only over those partial aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateline.functions.ratios import integer_divide
from lateline.sources.scratch import materialize_with_metrics

SALT_COLUMN = "_salt"

_NUM_SALT_BUCKETS = 4096
_ROWS_PER_PART = 1_000_000
_MAX_BROADCAST_GROUPS = 500_000
_MAX_BROADCAST_FILE_BYTES = 8 * 1024 * 1024


def make_group_splitter(
    rows: DataFrame, keys: Sequence[str], rows_per_part: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``parts``, the number of buckets a group needs given its size in ``rows``.

    The lookup table holds only a key hash and a bucket count for each group that needs multiple buckets.
    It is broadcast if its row count is small enough.
    """
    key_hash = F.xxhash64(*keys)
    part_counts = rows.groupBy(key_hash.alias("_group")).agg(
        F.ceil(F.count("*") / rows_per_part).alias("parts")
    )
    hot_groups, hot_group_count = materialize_with_metrics(
        part_counts.filter(F.col("parts") > 1), F.count("*")
    )
    hot_groups = (
        F.broadcast(hot_groups)
        if hot_group_count <= _MAX_BROADCAST_GROUPS
        else hot_groups
    )

    def with_parts(df: DataFrame) -> DataFrame:
        if not hot_group_count:
            return df.withColumn("parts", F.lit(1).cast("bigint"))
        return (
            df.join(hot_groups, key_hash == F.col("_group"), "left")
            .drop("_group")
            .fillna({"parts": 1})
        )

    return with_parts


class HotKeys:
    """Detect the hot keys of a DataFrame once, for reuse across any number of salted joins."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_part: int = _ROWS_PER_PART
    ):
        self._types = {key: rows.schema[key].dataType for key in keys}
        self._with_parts = make_group_splitter(rows, keys, rows_per_part)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN`` to the large side of a join, distributing each hot key over several salt values."""
        return (
            self._with_parts(rows)
            .withColumn(SALT_COLUMN, F.pmod(F.xxhash64(*rows.columns), F.col("parts")))
            .drop("parts")
        )

    def repeat(self, other: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per salt value of its key."""
        # Cast the keys first, because equal values hash the same only if their types match.
        cast_df = other.withColumns(
            {key: F.col(key).cast(data_type) for key, data_type in self._types.items()}
        )
        salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        return self._with_parts(cast_df).withColumn(SALT_COLUMN, salts).drop("parts")

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        return (
            self.spread(rows)
            .join(self.repeat(other), [*self._types, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )


def join_lookup_table(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    file_bytes: int,
    rows_per_part: int = _ROWS_PER_PART,
) -> DataFrame:
    """Left-join a lookup table, broadcasting it if its files are small and salting hot keys otherwise."""
    if file_bytes <= _MAX_BROADCAST_FILE_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys), "left")
    return HotKeys(rows, keys, rows_per_part).join(rows, lookup_df, "left")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join with null-safe equality, matching ``groupBy`` semantics. Each join key appears once in the output."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **totals: tuple[Callable, Column],
) -> DataFrame:
    """Add group-level aggregates to each row. Each total pairs ``F.sum``, ``F.min`` or ``F.max`` with a column.

    Groups are salted by a hash of ``salt_by``, so the join for a single group is distributed across tasks.
    """
    salted = rows.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALT_BUCKETS))
    )
    partials = salted.groupBy(*keys, SALT_COLUMN).agg(
        *(agg(col).alias(name) for name, (agg, col) in totals.items())
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partials.withColumns(
        {name: agg(name).over(group_window) for name, (agg, _) in totals.items()}
    )
    return join_null_safe(salted, group_totals, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def compute_band_offsets(
    rows: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``band_size``, the ``before_band`` offset and ``group_size`` for each ``band`` of a group.

    A band is a contiguous range of the sort order. A row's rank in its group is ``before_band`` plus its
    rank in the band, so each band can be sorted independently.
    """
    bands = rows.groupBy(*keys, "band").agg(F.sum(weight).alias("band_size"))
    group_window = Window.partitionBy(*keys)
    return bands.withColumns(
        {
            "before_band": F.sum("band_size").over(group_window.orderBy("band"))
            - F.col("band_size"),
            "group_size": F.sum("band_size").over(group_window),
        }
    )


def quantile_position(fraction: Fraction, size: Column) -> Column:
    """Return the 1-based rank of a quantile among ``size`` values: ``ceil(fraction * size)``."""
    return integer_divide(size * fraction.numerator - 1, fraction.denominator) + 1


def compute_exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, Fraction],
    band_width: int,
) -> DataFrame:
    """Compute ``group_size`` and exact nearest-rank quantiles for each group, without interpolation.

    ``counts`` has one row per group and integer ``value``, with its ``count``. Only bands that contain a
    requested rank are sorted, and no band has more than ``band_width`` rows.
    """
    banded = counts.withColumn("band", F.floor(F.col("value") / band_width))
    ranks = {
        name: quantile_position(fraction, F.col("group_size"))
        for name, fraction in fractions.items()
    }
    first_rank = F.col("before_band") + 1
    last_rank = F.col("before_band") + F.col("band_size")
    target_bands = compute_band_offsets(banded, keys, F.col("count")).filter(
        F.exists(
            F.array(*ranks.values()), lambda rank: rank.between(first_rank, last_rank)
        )
    )
    band_window = Window.partitionBy(*keys, "band").orderBy("value")
    ranked = join_null_safe(banded, target_bands, [*keys, "band"]).withColumn(
        "reached", F.col("before_band") + F.sum("count").over(band_window)
    )
    return ranked.groupBy(*keys, "group_size").agg(
        *(
            F.min(F.when(F.col("reached") >= rank, F.col("value"))).alias(name)
            for name, rank in ranks.items()
        )
    )
