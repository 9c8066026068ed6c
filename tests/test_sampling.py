"""Tests for stratified sampling: sample sizes, selection bias and independence from input order."""

import math
from collections import Counter
from statistics import mean

import pytest

from lateline.operators.queries import export_sample
from lateline.operators.sampling import stratified_sample
from lateline.sources import dataset
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import make_df

SCHEMA = "kind string, value int"


def test_export_samples_ten_percent_of_each_stratum(spark, awkward_dir):
    population = dataset.silver(awkward_dir).read(spark).toArrow()
    sample = export_sample(spark, awkward_dir).toArrow()
    assert Counter(collect_tuples(sample)) <= Counter(collect_tuples(population))
    stratum_sizes, sample_sizes = (
        Counter(collect_tuples(table.select(["route_id", "delay_category"])))
        for table in (population, sample)
    )
    for stratum, size in stratum_sizes.items():
        assert max(1, size // 10) <= sample_sizes[stratum] <= math.ceil(size / 10)


@pytest.mark.parametrize("rows_per_band", [50, 100_000])
def test_duplicate_and_distinct_rows_have_equal_sampling_probability(
    spark, rows_per_band
):
    rows = (
        [("hot", -1)] * 3000
        + [("hot", value) for value in range(6000)]
        + [(None, None)] * 3
    )
    sample = collect_tuples(
        stratified_sample(
            make_df(spark, SCHEMA, rows), ["kind"], rows_per_band=rows_per_band
        )
    )
    assert Counter(kind for kind, _ in sample) == {"hot": 900, None: 1}
    assert sample.count(("hot", -1)) == 300
    assert mean(
        value for kind, value in sample if kind and value >= 0
    ) == pytest.approx(3000, abs=250)


def test_sample_depends_on_seed_but_not_input_order(spark):
    rows = [("ab"[value % 2], value % 700) for value in range(1000)]

    def collect_sample(input_rows, seed):
        return sorted(
            collect_tuples(
                stratified_sample(
                    make_df(spark, SCHEMA, input_rows),
                    ["kind"],
                    seed=seed,
                    rows_per_band=99,
                )
            )
        )

    assert (
        collect_sample(rows, seed=1)
        == collect_sample(rows[::-1], seed=1)
        != collect_sample(rows, seed=2)
    )


def test_full_sample_keeps_all_duplicates_of_hot_key(spark):
    duplicates_df = spark.range(150_000).selectExpr("'hot' AS kind", "1 AS value")
    sample_df = stratified_sample(duplicates_df, ["kind"], one_in=1, rows_per_band=1000)
    assert_same_rows(sample_df.groupBy("kind", "value").count(), [("hot", 1, 150_000)])
