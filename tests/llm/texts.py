"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "secrets n_tokens leaks score toxicity toxic passages slot start end row id size band lot offset group count "
    "holder seed fold family parts component_id n_links rank key stream"
).split()


def random_words(
    count: int, seed: object, alphabet: str = "bcdfghklmnprstvaeio"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def random_text(n_words: int, seed: object) -> str:
    return " ".join(random_words(n_words, seed))


def apply_random_edits(words: list[str], edits: int, seed: object) -> list[str]:
    """Return a copy of ``words`` with ``edits`` random substitutions, insertions or deletions applied."""
    rng, words = random.Random(str(seed)), list(words)
    for new_word in random_words(edits, (seed, "edits")):
        pos = rng.randrange(max(1, len(words)))
        n_deleted, inserted = rng.choice([(1, [new_word]), (0, [new_word]), (1, [])])
        words[pos : pos + n_deleted] = inserted
    return words


def make_documents_df(
    spark: SparkSession, texts: list[str | None] | list[tuple]
) -> DataFrame:
    """Build a documents DataFrame from texts (with the index as ``doc_id``) or tuples of leading column values."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values ordered by ``doc_id``, nulls first."""
    return df.toArrow().sort_by("doc_id", null_placement="at_start")[column].to_pylist()
