"""Test benchmark decontamination against a brute-force comparison of all item-text pairs. All items are synthetic."""

import random
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pytest

from lateline.llm import decontamination
from lateline.llm.decontamination import PieceIndex, drop_leaks, find_leaks
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support.rows import make_df


def items(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def reference_substring_distance(item, words):
    """Return the minimum edit distance between ``item`` and any contiguous span of ``words``."""
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


@pytest.mark.parametrize("block_bytes", [700, 10**6])
def test_leaks_match_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(5)
    vocabulary = random_words(5, "few")
    benchmark_items = [rng.choices(vocabulary, k=rng.randint(8, 30)) for _ in range(12)]
    make_padding = partial(rng.choices, vocabulary)
    texts = [
        make_padding(k=n % 7)
        + apply_random_edits(rng.choice(benchmark_items), n % 9, n)
        + make_padding(k=n % 5)
        for n in range(200)
    ]
    distances = [
        [
            (item_id, reference_substring_distance(item, words))
            for item_id, item in enumerate(benchmark_items)
        ]
        for words in texts
    ]
    expected = [
        [
            (n, distance)
            for n, distance in doc_distances
            if distance <= len(benchmark_items[n]) // 5
        ]
        for doc_distances in distances
    ]
    assert 50 < sum(map(bool, expected)) < 180

    benchmark = items(spark, list(enumerate(map(" ".join, benchmark_items))))
    result = collect_by_doc_id(
        find_leaks(
            make_documents_df(spark, list(map(" ".join, texts))),
            benchmark,
            block_bytes=block_bytes,
        ),
        "leaks",
    )
    assert [
        [(leak["item_id"], leak["distance"]) for leak in doc_leaks]
        for doc_leaks in result
    ] == expected


def test_common_phrase_does_not_trigger_all_pairs_verification(monkeypatch):
    phrase = "which of the following is true"
    questions = [f"{phrase} {random_text(24, n)}" for n in range(1000)]
    texts = [
        f"{random_text(30, (n, 'before'))} {phrase} {random_text(30, (n, 'after'))}"
        for n in range(300)
    ]
    best_match_spy = Mock(wraps=decontamination.best_match)
    monkeypatch.setattr(decontamination, "best_match", best_match_spy)
    index = PieceIndex(
        list(range(1000)), pa.array(questions), error_rate=0.2, min_words=8
    )
    *clean, leaked = index.search(pa.array([*texts, questions[7]]))
    assert not any(clean) and leaked == [(7, 0, 30, 0, len(questions[7]))]
    assert best_match_spy.call_count < 300


def test_short_items_match_exactly_and_skipped_item_count_is_logged(spark, caplog):
    unspaced = "一列火车每小时行驶八十公里三小时后它走了多少公里"
    spaced = "Which tramline crosses the river?"
    texts = [
        f"题目 请问{unspaced}呢",
        f"So, {spaced.upper()}",
        "which tramline crosses the riverbed",
        "which tramline",
    ]
    docs = make_documents_df(
        spark, [*texts, "crosses the river", unspaced[:-1], "yes", None]
    ).coalesce(1)
    result = collect_by_doc_id(
        find_leaks(
            docs, items(spark, [(1, unspaced), (2, spaced), (3, "yes"), (4, None)])
        ),
        "leaks",
    )
    expected = [
        [(1, 0, 1, 3, len(texts[0]))],
        [(2, 0, 5, 4, len(texts[1]) - 1)],
        *[[]] * 6,
    ]
    assert [
        [tuple(leak.values()) for leak in doc_leaks] for doc_leaks in result
    ] == expected
    assert "2 of 4 benchmark items" in caplog.text


def test_handles_edge_case_inputs_and_reports_first_best_match_span(spark):
    item = "Wie groß ist die Straße, wenn zwölf Bäume an ihr stehen?"
    uppercase_item = "WIE GROSS — IST DIE STRASSE!! WENN ZWÖLF BÄUME AN IHR STEHEN"
    long_text = random_text(100_000, 1)
    partial_rows = [
        (4, "Wie groß ist die Straße,"),
        (5, "wenn zwölf Bäume an ihr stehen?"),
    ]
    rows = [
        (None, f"{item} {item}"),
        (1, None),
        (2, ""),
        *[(3, f"é {long_text} {uppercase_item}.")] * 2,
        *partial_rows,
        (6, "yes"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).coalesce(1)
    benchmark = with_conflicting_columns(
        items(spark, [(7, item), (7, item), (8, None), (None, ""), (9, "yes")])
    )

    spans = [
        [(leak["start"], leak["end"]) for leak in doc_leaks]
        for doc_leaks in collect_by_doc_id(find_leaks(docs, benchmark), "leaks")
    ]
    offset = len(long_text) + 3
    assert spans == [
        [(0, len(item) - 1)],
        [],
        [],
        *[[(offset, offset + len(uppercase_item))]] * 2,
        [],
        [],
        [],
    ]
    clean_docs = drop_leaks(docs, benchmark)
    assert (
        collect_by_doc_id(clean_docs, "doc_id") == [1, 2, 4, 5, 6]
        and collect_by_doc_id(clean_docs, "leaks") == ["theirs"] * 5
    )
    assert (
        drop_leaks(docs, items(spark, [])).count()
        == drop_leaks(docs, items(spark, [(9, "yes")])).count()
        == 8
    )
