"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql.types import StructType

from tests.llm.texts import DOCUMENT_SCHEMA, random_text
from tests.support.rows import write_rows

_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
_DUPLICATE_DOCUMENT = (4, random_text(80, "repeated"), "aa", "web", 0)
_EDGE_CASE_ROWS = {
    "documents": [
        (0, None, None, None, None),
        (1, "", "aa", "", 0),
        (2, " \t\n", "bb", "web", 3),
        (3, random_text(40_000, "long"), None, "web", None),
        *[_DUPLICATE_DOCUMENT] * 3,
        (5, "x" * 50_000, "bb", None, -1),
        (6, "\0 \U0001f68c é  ", "aa", "odd", 9),
        (None, random_text(80, "no id"), "aa", "web", 0),
    ],
    "labels": [
        (0, 1, 1),
        (1, None, None),
        (None, 0, 1),
        (4, 1, 0),
        (4, 1, 0),
        (99, 0, 1),
    ],
    "benchmark": [
        (None, None),
        (1, ""),
        (2, random_text(20, "item")),
        (2, random_text(20, "item")),
    ],
    "embeddings": [
        (0, None, None),
        (1, [], 0),
        (2, [1, None], 0),
        *[(3, [1, 2], None)] * 2,
        (None, [1, 2], 0),
    ],
}


def _write_corpus(output_dir, rows_by_table: dict[str, list]) -> str:
    for name, schema in _SCHEMAS.items():
        write_rows(
            output_dir / f"{name}.parquet",
            StructType.fromDDL(schema),
            rows_by_table.get(name, []),
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Create a corpus directory with nulls in every column, duplicate rows, and empty and very long texts."""
    return _write_corpus(tmp_path_factory.mktemp("odd-corpus"), _EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})
