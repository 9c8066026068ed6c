"""Test tokenization, edit distance and connected components against reference implementations."""

import random
import re
import unicodedata
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lateline.llm import links, tasks
from lateline.llm.edit_distance import best_match, edit_distance
from lateline.llm.words import folded_words, spaced_words
from tests.llm.texts import collect_by_doc_id, make_documents_df
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import make_df

TEXTS = st.lists(
    st.text("aAbé ÉßﬁΣ\t\n\0 ’-7\U0001f68c", max_size=40), min_size=1, max_size=6
)
SYMBOLS = st.text("abc", max_size=12)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_symbol != right_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def split_at_spaces(text):
    return re.findall(r"[^ \t-\r]+", text), lambda word: word.encode().lower().decode()


def split_at_punctuation(text):
    words = ["".join(run) for is_word, run in groupby(text, str.isalnum) if is_word]
    return words, lambda word: unicodedata.normalize("NFKC", word).casefold()


@pytest.mark.parametrize(
    ("cut", "plain"),
    [(spaced_words, split_at_spaces), (folded_words, split_at_punctuation)],
)
@hypothesis_settings
@given(TEXTS)
def test_tokens_spans_and_ngrams_match_reference(cut, plain, texts):
    words, ngrams = cut(pa.array(["sliced off", *texts])[1:]), set()
    for text, (start, end) in zip(texts, pairwise(words.bounds)):
        raw_tokens, normalize = plain(text)
        assert [
            text[slice(*words.span(index, index + 1))] for index in range(start, end)
        ] == raw_tokens
        assert words.vocabulary.take(words.codes[start:end]).to_pylist() == list(
            map(normalize, raw_tokens)
        )
        ngrams |= {
            (tuple(map(normalize, raw_tokens[n : n + 3])), words.grams(3)[start + n])
            for n in range(len(raw_tokens))
        }
    assert (
        len(ngrams)
        == len({ngram for ngram, _ in ngrams})
        == len({ngram_hash for _, ngram_hash in ngrams})
    )


def test_long_words_that_differ_in_one_byte_or_in_order_hash_differently():
    variants = {
        "a" * position + "b" + "a" * (40 - position) for position in range(41)
    } | {"a" * n for n in range(1, 42)}
    assert len(set(spaced_words(pa.array(list(variants))).hashes)) == len(variants)


@hypothesis_settings
@given(SYMBOLS, SYMBOLS)
def test_edit_distance(left, right):
    assert edit_distance(left * 7, right * 7) == reference_edit_distance(
        left * 7, right * 7
    )


@hypothesis_settings
@given(SYMBOLS.filter(bool), SYMBOLS)
def test_best_match_ranks_by_distance_then_end_offset_then_length(pattern, text):
    spans = [
        (start, end)
        for end in range(1, len(text) + 1)
        for start in reversed(range(end))
    ]
    matches = [
        (reference_edit_distance(pattern, text[start:end]), start, end)
        for start, end in spans
    ]
    candidates = [match for match in matches if match[0] <= len(pattern) // 2]
    assert best_match(pattern, text, len(pattern) // 2) == min(
        candidates, key=lambda match: match[0], default=None
    )


@pytest.mark.parametrize("edges_per_task", [10, links.EDGES_PER_TASK])
def test_component_id_is_min_node_regardless_of_task_count(spark, edges_per_task):
    chain = random.Random(1).sample(range(-50, 50), 100)
    spokes = range(101, 160)
    edges = [
        *pairwise(chain),
        *((spoke, 200) for spoke in spokes),
        (300, 300),
        (200, 101),
    ]
    result = links.smallest_reachable(
        make_df(spark, "source long, target long", edges), edges_per_task
    )
    assert_same_rows(
        result,
        [(node, -50) for node in chain] + [(node, 101) for node in (*spokes, 200)],
    )


def test_batches_are_bounded_without_splitting_texts(spark):
    sizes = [tasks.SLICE_BYTES // 2] * 4 + [2 * tasks.SLICE_BYTES, 0]

    def measure_batch(texts):
        return {
            "own": [len(text) for text in texts.to_pylist()],
            "company": [len(texts)] * len(texts),
        }

    docs = make_documents_df(spark, ["x" * size for size in sizes]).coalesce(1)
    result = tasks.with_computed_columns(docs, measure_batch, "own int, company int")
    assert collect_by_doc_id(result, "own") == sizes
    assert max(collect_by_doc_id(result, "company")) == 2


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Synthetic input with deliberately invalid UTF-8.
    malformed = spark.range(1).select(
        F.lit(b"a\xff\x80 b").cast("string").alias("text")
    )
    result = tasks.with_computed_columns(
        malformed, lambda texts: {"seen": texts.to_pylist()}, "seen string"
    )
    assert collect_tuples(result.select("seen")) == [("a�� b",)]
