"""Tests for compacting a date partition that is too large to sort in a single task."""

from lateline.plans import compaction
from lateline.sources.versioned import VersionedTable
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import time_at, bronze_row, append_file


def test_large_file_is_sorted_in_range_partitions_before_write_stage(
    spark, lake, monkeypatch
):
    plans, original_draft = [], VersionedTable.draft

    def spy_draft(table, df):
        assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_draft(table, df)

    monkeypatch.setattr(VersionedTable, "draft", spy_draft)
    monkeypatch.setattr(compaction, "_ROWS_PER_SORT", 100)
    for _ in range(2):
        append_file(
            lake.bronze.streamed,
            [bronze_row(i, arrived=time_at(i % 97)) for i in range(500)],
        )
    original_rows = collect_tuples(lake.bronze.read(spark))
    assert compaction.compact_bronze(spark, lake.bronze) == 1000

    [plan] = plans
    assert (
        plan.index("Exchange") < plan.index("Sort [") < plan.index("rangepartitioning")
        and "FIRST, 10)" in plan
    )
    assert_same_rows(lake.bronze.read(spark), original_rows)
    assert len(lake.bronze.read(spark).inputFiles()) == 1
