"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lateline.named_queries import Query
from lateline.session import run_concurrently


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run the statement in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, as summation order can vary."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the column names, column types and rows match the statement's result in DuckDB."""
    actual_table = actual.toArrow()
    expected_table = run_sql(statement, data_dir)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_same_rows(collect_tuples(actual_table), collect_tuples(expected_table))


def assert_query_matches_sql(
    spark: SparkSession, query: Query, statement: str, data_dirs: Iterable[str]
) -> None:
    """Run ``assert_matches_sql`` on the directories concurrently, since each comparison uses only one core."""

    def compare(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), statement, data_dir)
        except Exception as error:
            error.add_note(f"on {data_dir}")
            raise

    run_concurrently(spark, *(partial(compare, data_dir) for data_dir in data_dirs))


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]
