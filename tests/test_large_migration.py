"""Tests for writing and reconciling layers that are too large for a single task."""

import re

from lateline.plans import migration
from lateline.sources.silver import SilverTable
from tests.support.compare import assert_same_rows
from tests.support.rows import bronze_row, append_file, make_silver_df, silver_row


def test_distinct_count_parallelism_scales_with_row_count(spark, lake, monkeypatch):
    monkeypatch.setattr(migration, "_ROWS_PER_TASK", 10)
    append_file(lake.bronze.streamed, [bronze_row(i % 50) for i in range(70)])
    lake.silver.overwrite(
        make_silver_df(spark, [silver_row(i % 40) for i in range(90)])
    )
    totals_df = migration.compute_daily_control_totals(spark, lake)
    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == ["7", "9"]
    assert_same_rows(
        totals_df.select("layer", "row_count", "distinct_rows"),
        [("bronze", 70, 50), ("silver", 90, 40)],
    )


def test_silver_overwrite_uses_concurrent_writer_per_category_and_restores_conf(
    spark, lake, monkeypatch
):
    original_conf = spark.conf.getAll
    original_writer = SilverTable._writer
    writer_limits = []

    def spy_writer(table, df):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        return original_writer(table, df)

    monkeypatch.setattr(SilverTable, "_writer", spy_writer)
    lake.silver.overwrite(
        make_silver_df(
            spark, [silver_row(delay) for delay in (0, 100, 400, 1000) * 3]
        ).coalesce(1)
    )
    assert min(writer_limits) > len(lake.silver.read(spark).inputFiles()) == 4
    assert lake.silver.read(spark).count() == 12 and spark.conf.getAll == original_conf
