"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from contextlib import redirect_stdout
from fractions import Fraction
from io import StringIO

import pytest

from lateline.llm import jaccard_join, queries
from lateline.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from lateline.sql_text import get_query_sql
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def reference_jaccard_components(texts, threshold):
    """Compute ``doc_id, n_shingles, component_id, n_links`` for each text by brute force."""
    words = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    shingle_sets = [
        {
            tuple(tokens[n : n + 5])
            for n in range(max(len(tokens) - 4, min(len(tokens), 1)))
        }
        for tokens in words
    ]
    neighbours = [
        [
            n
            for n, right in enumerate(shingle_sets)
            if n != doc_id
            and left
            and len(left & right) >= threshold * len(left | right)
        ]
        for doc_id, left in enumerate(shingle_sets)
    ]
    components = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return [
        (n, len(shingle_sets[n]), components[n], len(neighbours[n]))
        for n in range(len(shingle_sets))
    ]


def make_near_duplicate_corpus():
    """Build texts with edit chains, a large near-duplicate cluster, boilerplate, and pairs at and just below the threshold."""
    rng, texts = random.Random(6), []
    for chain_id in range(25):
        words = random_words(rng.randint(6, 120), chain_id)
        for step in range(rng.randint(1, 10)):
            texts.append(
                words := apply_random_edits(words, rng.randrange(4), (chain_id, step))
            )
    texts += [
        apply_random_edits(random_words(90, "crowd"), n % 4, n) for n in range(120)
    ]
    texts += [
        random_words(40, "boilerplate") + random_words(n % 20, ("own", n))
        for n in range(60)
    ]
    texts += [
        random_words(length, seed)
        for seed, length in [(100, 34), (100, 44), (101, 33), (101, 44)]
    ]
    short_texts = [
        None,
        None,
        "",
        " \n",
        "One\ttwo",
        "one two ",
        "one  twó",
        "ONE TWÓ",
        "a a a a a a a",
    ]
    texts = [*map(" ".join, texts), *short_texts]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("threshold", "group_size", "count_links"),
    [(0.75, 4, False), (0.75, 7, True), (0.5, 256, False)],
)
def test_components_and_links_match_brute_force(
    spark, threshold, group_size, count_links
):
    texts = make_near_duplicate_corpus()
    result = cluster_near_duplicates(
        make_documents_df(spark, texts),
        threshold,
        group_size=group_size,
        count_links=count_links,
    )
    assert_same_rows(
        result,
        [
            row[: 3 + count_links]
            for row in reference_jaccard_components(texts, Fraction(threshold))
        ],
    )


def test_large_cluster_is_connected_without_comparing_all_group_pairs(
    spark, monkeypatch
):
    base_words = random_words(200, "crowd")
    recorded_counts = []
    original_fn = jaccard_join._opened

    def record_counts(groups, pairs, threshold):
        recorded_counts.append((groups.count(), pairs.count()))
        return original_fn(groups, pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_opened", record_counts)
    result = cluster_near_duplicates(
        make_documents_df(
            spark, [" ".join(apply_random_edits(base_words, 1, n)) for n in range(1500)]
        ),
        group_size=8,
    )
    assert set(collect_by_doc_id(result, "component_id")) == {0}
    (group_count, first_pass_pairs), (_, second_pass_pairs) = recorded_counts
    assert (
        group_count > 100
        and first_pass_pairs < 10 * group_count
        and second_pass_pairs == 0
    )


def test_handles_null_and_duplicate_ids_and_long_common_prefixes(spark):
    prefix = random_text(30_000, 1)
    short_text = random_text(20, 2)
    rows = [
        (None, short_text),
        (-5, short_text),
        (7, short_text),
        (7, short_text),
        (8, None),
        (8, None),
        (9, ""),
    ]
    rows += [
        (10, prefix),
        (11, f"{prefix} {random_text(11_000, 3)}"),
        (12, f"{prefix} {random_text(100, 4)}"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_by_doc_id(cluster_near_duplicates(docs), "component_id") == [
        None,
        -5,
        -5,
        -5,
        8,
        8,
        9,
        10,
        11,
        10,
    ]
    deduplicated = drop_near_duplicates(docs)
    assert (
        collect_by_doc_id(deduplicated, "doc_id") == [None, -5, 8, 9, 10, 11]
        and deduplicated.columns == docs.columns
    )


def test_deduplication_avoids_aggregation_and_preserves_column_order(spark):
    docs = make_documents_df(
        spark, [random_text(20, 1), random_text(20, 2), random_text(20, 1)]
    ).select("text", "doc_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_by_doc_id(
        deduplicated, "doc_id"
    ) == [0, 1]
    with redirect_stdout(StringIO()) as plan:
        deduplicated.explain()
    assert "Aggregate" not in plan.getvalue()


def test_query_matches_sql_on_sample_corpus(spark, sample_dir):
    query = queries.near_duplicate_documents
    assert_matches_sql(query(spark, sample_dir), get_query_sql(query), sample_dir)
