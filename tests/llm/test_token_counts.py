"""Tests for token counting, using encoding lengths from the ``tokenizers`` library as the reference."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lateline.llm import queries
from lateline.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\0\x85  　​",
    "  ",
    "'s",
    "'LL",
    "'",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
EDGE_CASE_FRAGMENTS += [
    "<|startoftext|>",
    "ΟΔΟΣ",
    "İ",
    "ẞ",
    "é",
    "́",
    "42",
    "½",
    "日本語",
    "\U0001f68c",
    "word",
    "?!",
    "aa",
]


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def reference_token_counts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_counts_match_reference_for_whitespace_unicode_and_special_tokens(name):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(5000)
    ]
    counter = TokenCounter(tokenizer_file(name).read_text(encoding="utf-8"))
    counter.require_support()
    assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
        tokenizer_file(name), texts
    )


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="white space"):
        TokenCounter(json.dumps(config)).require_support()


def test_counts_match_reference_for_null_duplicate_and_very_long_texts(spark):
    texts = ["no id", None, "", random_text(30_000, 1), *["ab" * 40_000] * 2]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, list(zip([None, 1, 2, 3, 4, 4], texts)))
    )
    assert collect_by_doc_id(
        count_tokens(docs_df, str(tokenizer_file())), "n_tokens"
    ) == reference_token_counts(tokenizer_file(), texts)


def test_token_lengths_match_reference_on_sample_corpus(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    docs_with_counts = zip(
        docs["doc_id"],
        docs["text"],
        reference_token_counts(tokenizer_file(), docs["text"]),
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in docs_with_counts
    ]
    assert_same_rows(queries.token_lengths(spark, sample_dir), expected)
