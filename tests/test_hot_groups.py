"""Tests that the skew-handling operators return the same rows as a standard join, window or sort."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lateline.operators import hot_groups
from lateline.session import with_settings
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import make_df

HOT, MISSING = 1, 3
ROWS = [(HOT, value % 97 - 40) for value in range(1000)] + [
    (2, 5),
    (2, 5),
    (MISSING, 0),
    (None, -7),
    (None, 8),
]


@pytest.fixture
def rows(spark):
    return make_df(spark, "key int, value int", ROWS)


def sorted_values_for_key(key):
    return sorted(value for row_key, value in ROWS if row_key == key)


@pytest.mark.parametrize("file_bytes", [0, 2**40])
def test_lookup_join_distributes_hot_key_regardless_of_table_size(
    spark, rows, file_bytes
):
    names = {HOT: "hot", 2: "rare", 4: "unused"}
    lookup_df = make_df(spark, "key bigint, name string", list(names.items()))
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with with_settings(
        spark, no_broadcast_or_aqe | {"spark.sql.shuffle.partitions": "8"}
    ):
        joined_df = hot_groups.join_lookup_table(
            rows.repartition(8), lookup_df, ["key"], file_bytes, rows_per_part=50
        )
        actual = collect_tuples(joined_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in actual],
        [(key, value, names.get(key)) for key, value in ROWS],
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(ROWS) / 2


def test_group_totals_treat_null_as_a_key(rows):
    aggregations = {"total": (F.sum, F.col("value")), "least": (F.min, F.col("value"))}
    expected = [
        (key, value, sum(sorted_values_for_key(key)), min(sorted_values_for_key(key)))
        for key, value in ROWS
    ]
    assert_same_rows(
        hot_groups.with_group_totals(rows, ["key"], "value", **aggregations), expected
    )


@pytest.mark.parametrize("band_width", [1, 7, 1000])
def test_quantiles_are_independent_of_band_width(rows, band_width):
    probabilities = {
        "low": Fraction(7, 100),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    groups = {key: sorted_values_for_key(key) for key in dict(ROWS)}
    expected = [
        (
            key,
            len(values),
            *(
                values[math.ceil(probability * len(values)) - 1]
                for probability in probabilities.values()
            ),
        )
        for key, values in groups.items()
    ]
    counts_df = rows.groupBy("key", "value").count()
    assert_same_rows(
        hot_groups.compute_exact_quantiles(
            counts_df, ["key"], probabilities, band_width
        ),
        expected,
    )
