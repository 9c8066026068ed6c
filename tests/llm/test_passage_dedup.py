"""Tests for match chaining against a brute-force reference, and for passage deduplication on synthetic texts."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from lateline.llm import (
    cells,
    dense_seeds,
    passage_dedup,
    second_runs,
    surroundings,
    tasks,
)
from lateline.llm.chaining import Alignment, Match, align_chain, chain_matches
from lateline.llm.passage_dedup import remove_repeated_passages, find_minimizers
from lateline.llm.surroundings import may_align
from lateline.llm.words import spaced_words
from lateline.sources.files import StoragePath
from lateline.sources.scratch import get_checkpoint_dir
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    random_words,
    random_text,
    with_conflicting_columns,
)

GAP_COST = 0.25


def gap(prev_match, next_match):
    """Return the number of words skipped between two matches, or None if they overlap or are out of order."""
    skipped = (
        next_match.start - prev_match.start - prev_match.length,
        next_match.origin - prev_match.origin - prev_match.length,
    )
    return sum(skipped) if min(skipped) >= 0 else None


def reference_duplicate_positions(texts):
    """For each text, yield the word positions covered by a 50-word window that also occurs in an earlier text."""
    seen = set()
    for words in texts:
        windows = {
            start: tuple(words[start : start + 50]) for start in range(len(words) - 49)
        }
        yield {
            pos
            for start, window in windows.items()
            if window in seen
            for pos in range(start, start + 50)
        }
        seen |= set(windows.values())


def with_every_changed(words, step):
    return [
        f"{word}0" if pos % step == step - 1 else word for pos, word in enumerate(words)
    ]


def reference_deduplicated_words(texts):
    duplicate_positions = reference_duplicate_positions(texts)
    return [
        [word for pos, word in enumerate(words) if pos not in duplicates]
        for words, duplicates in zip(texts, duplicate_positions)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_best_chain_score_matches_brute_force(seed):
    rng, scores = random.Random(seed), {}
    matches = sorted(
        {
            Match(rng.randrange(200), rng.randrange(200), rng.randint(1, 25))
            for _ in range(50)
        }
    )
    for match in matches:
        candidate_scores = [
            score - GAP_COST * gap(prev, match)
            for prev, score in scores.items()
            if gap(prev, match) is not None
        ]
        scores[match] = match.length + max([0, *candidate_scores])
    chains = chain_matches(matches, GAP_COST)
    best_score = sum(match.length for match in chains[0]) - GAP_COST * sum(
        gap(*pair) for pair in pairwise(chains[0])
    )
    assert best_score == max(scores.values())
    assert sorted(match for chain in chains for match in chain) == matches


def test_alignment_extends_across_small_edits_and_splits_at_unrelated_words():
    source = list(range(100))
    words = [
        *source[:5],
        -1,
        *source[6:30],
        *source[32:50],
        *range(-40, -10),
        *source[80:],
    ]
    chain = [Match(10, 10, 10), Match(33, 35, 10), Match(83, 85, 5)]
    assert list(align_chain(words, source, chain)) == [
        Alignment(0, 48, 0, 50, 3),
        Alignment(78, 98, 80, 100, 0),
    ]


def test_span_of_twice_the_seed_length_shares_a_minimizer_at_any_offset():
    for seed in range(50):
        shared = random_text(19, seed)
        left, right = (
            f"{random_text(n, n)} {shared} {random_text(seed % n, -n)}" for n in (3, 30)
        )
        assert set.intersection(
            *(
                set(find_minimizers(spaced_words(pa.array([text])), 10)[1])
                for text in (left, right)
            )
        )


def test_exact_duplicate_removal_matches_sliding_window_reference(spark):
    rng = random.Random(7)
    passages = [random_words(length, length) for length in (30, 49, 50, 51, 80, 300)]
    texts = [
        [
            word
            for part in range(n % 4)
            for word in random_words(15, (n, part)) + rng.choice(passages)
        ]
        for n in range(150)
    ]
    expected = reference_deduplicated_words(texts)
    result_df = remove_repeated_passages(
        make_documents_df(spark, list(map(" ".join, texts)))
    )
    assert [text.split() for text in collect_by_doc_id(result_df, "text")] == expected
    assert collect_by_doc_id(result_df, "n_removed_words") == [
        len(words) - len(remaining) for words, remaining in zip(texts, expected)
    ]


def test_finds_passage_whose_seeds_all_first_occur_in_short_quotes(spark):
    texts = []
    for length in (49, 50, 51, 58, 200):
        for in_same_doc in (False, True):
            passage = random_words(length, (length, in_same_doc))
            quotes = [
                passage[n : n + 35] + random_words(20, (len(texts), n))
                for n in range(0, length, 12)
            ]
            original, copy = (
                random_words(n, (len(texts), "before", n)) + passage for n in (7, 30)
            )
            texts += (
                [sum(quotes, []) + original, copy]
                if in_same_doc
                else [*quotes, original, copy]
            )
    expected = reference_deduplicated_words(texts)
    result_df = remove_repeated_passages(
        make_documents_df(spark, list(map(" ".join, texts)))
    )
    assert sum(words != remaining for words, remaining in zip(texts, expected)) == 8
    assert [text.split() for text in collect_by_doc_id(result_df, "text")] == expected


def test_removes_every_duplicate_window_from_highly_repetitive_texts(spark):
    rng = random.Random(3)
    lines = [random_words(length, length) for length in (1, 3, 7, 12, 18, 25, 40)]
    texts = [
        sum((rng.choice(lines) * rng.choice([1, 1, 2, 9]) for _ in range(n % 9)), [])
        for n in range(200)
    ]
    passages_per_doc = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, list(map(" ".join, texts)))),
        "passages",
    )
    for words, duplicate_positions, passages in zip(
        texts, reference_duplicate_positions(texts), passages_per_doc
    ):
        word_offsets = [
            " ".join(words)[: passage["start"]].count(" ") for passage in passages
        ]
        assert duplicate_positions <= {
            offset + n
            for offset, passage in zip(word_offsets, passages)
            for n in range(passage["n_words"])
        }


def test_finds_near_duplicates_and_reports_their_source(spark):
    source = random_words(120, "passage")
    copies = [
        f"{random_text(30, n)} {' '.join(apply_random_edits(source, 6, n))} {random_text(30, -n)}"
        for n in range(1, 41)
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, [" ".join(source), *copies])
    )
    removed_from_source, *removed_from_copies = collect_by_doc_id(
        result_df, "n_removed_words"
    )
    assert removed_from_source == 0 and all(
        108 <= removed <= 126 for removed in removed_from_copies
    )
    assert all(
        any(passage["source_id"] == 0 and passage["edits"] <= 6 for passage in passages)
        for passages in collect_by_doc_id(result_df, "passages")[1:]
    )


def test_finds_near_duplicates_when_evenly_spaced_edits_leave_only_short_matches(spark):
    steps = range(4, 13)
    sources = [random_words(20 * step - 1, step) for step in steps]
    copies = list(map(with_every_changed, sources, steps))
    result_df = remove_repeated_passages(
        make_documents_df(spark, list(map(" ".join, sources + copies)))
    )
    assert collect_by_doc_id(result_df, "n_removed_words") == [0] * len(sources) + list(
        map(len, copies)
    )


def test_near_duplicate_matches_source_preceded_by_few_or_many_quotes(spark):
    quotes = []
    sources = [random_words(200, (repeats, "quoted")) for repeats in (1, 100)]
    for repeats, passage in zip((1, 100), sources):
        starts = list(range(0, 200, 12)) * repeats
        quotes += [
            passage[start : start + 35] + random_words(45, (repeats, i))
            for i, start in enumerate(starts)
        ]
    texts = quotes + sources + [with_every_changed(passage, 40) for passage in sources]
    *other_passages, first_copy_passages, second_copy_passages = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, list(map(" ".join, texts)))),
        "passages",
    )
    assert not any(other_passages)
    actual = [
        (passage["source_id"], passage["n_words"], passage["edits"])
        for passage in first_copy_passages + second_copy_passages
    ]
    assert actual == [(len(quotes), 199, 4), (len(quotes) + 1, 199, 4)]


def test_short_matches_in_mostly_different_text_do_not_form_a_passage():
    source = list(range(300))
    words = [word if word % 11 < 3 else -word for word in source]
    alignments = align_chain(
        words, source, [Match(start, start, 3) for start in range(0, 290, 11)]
    )
    assert max(alignment.equal_words for alignment in alignments) < 50


def test_finds_periodic_passage_when_first_document_has_the_line_only_twice(spark):
    line = random_text(10, "line") + "\n"
    result_df = remove_repeated_passages(
        make_documents_df(spark, [line * 2, line * 8, line * 7])
    )
    assert collect_by_doc_id(result_df, "n_removed_words") == [0, 0, 70]


def test_handles_edge_case_rows_long_texts_and_within_document_repeats(spark):
    shared = random_text(60, "shared")
    long_text = random_text(80_000, "long")
    self_repeating_text = " ".join([random_text(60, "echo")] * 3)
    rows = [
        (None, shared),
        (0, None),
        (1, ""),
        (2, self_repeating_text),
        (3, f"{long_text} {shared}"),
        (4, "ha " * 500),
    ]
    rows += [
        *[(5, f"Née à\n{shared.upper()}\n\nfin")] * 2,
        (6, long_text),
        (7, "ha " * 300),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert collect_by_doc_id(result_df, "text") == [text for _, text in rows[:6]] + [
        "Née à\nfin"
    ] * 2 + ["", ""]
    expected_passage = dict(
        start=6,
        end=6 + len(shared),
        n_words=60,
        edits=0,
        source_id=3,
        source_word=80_000,
    )
    assert (
        collect_by_doc_id(result_df, "passages")[:8]
        == [[]] * 6 + [[expected_passage]] * 2
    )
    assert set(collect_by_doc_id(result_df, "start")) == {"theirs"}


def test_checkpoint_data_is_smaller_than_input_when_no_passage_is_found(spark):
    texts = [
        f"{random_text(300, i)} {random_text(15, 'line')} {random_text(300, (i,))}"
        for i in range(1, 121)
    ]
    checkpoint_dir = StoragePath(spark, get_checkpoint_dir(spark))
    # A session's first job also writes the library to this directory, so run one before measuring.
    tasks.map_batches(spark.range(0), iter, "id long")
    size_before = checkpoint_dir.size()
    assert not any(
        collect_by_doc_id(
            remove_repeated_passages(make_documents_df(spark, texts)), "passages"
        )
    )
    assert checkpoint_dir.size() - size_before < sum(map(len, texts))


def test_finds_near_duplicates_across_buckets_batches_and_high_frequency_seeds(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "RECORDS_AT_ONCE", 4000)
    monkeypatch.setattr(cells, "_SMALL_SHUFFLE_BYTES", 50_000)
    monkeypatch.setattr(dense_seeds, "_CROWDED_USES", 1)
    sources = [random_words(399, (source_id, "spread")) for source_id in range(15)]
    copies = [with_every_changed(words, 8) for words in sources]
    passages_per_doc = collect_by_doc_id(
        remove_repeated_passages(
            make_documents_df(spark, list(map(" ".join, sources + copies)))
        ),
        "passages",
    )
    actual = [
        [
            (passage["source_id"], passage["n_words"], passage["edits"])
            for passage in passages
        ]
        for passages in passages_per_doc
    ]
    assert actual == [[]] * 15 + [[(source_id, 399, 49)] for source_id in range(15)]


def test_avoids_pairwise_chaining_of_documents_sharing_only_one_line(
    spark, monkeypatch
):
    pair_counts = []
    original_chains = passage_dedup._chains

    def chains_spy(matches_df, *args):
        pair_counts.append(matches_df.select("doc_id", "source_id").distinct().count())
        return original_chains(matches_df, *args)

    monkeypatch.setattr(passage_dedup, "_chains", chains_spy)
    monkeypatch.setattr(second_runs, "_USES_PER_BLOCK", 40)
    lines = [random_text(30, "one line"), random_text(30, "another line")]
    texts = [
        f"{random_text(60, i)} {lines[i % 2]} {random_text(60, (i,))}"
        for i in range(200)
    ]
    texts += [f"{lines[0]} {word} {lines[1]}" for word in ("first", "second")]
    *other_passages, last_doc_passages = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, texts)), "passages"
    )
    assert not any(other_passages)
    assert [
        (passage["source_id"], passage["n_words"], passage["edits"])
        for passage in last_doc_passages
    ] == [(200, 61, 1)]
    assert sum(pair_counts) < 2 * len(texts)


def test_windows_sharing_a_line_are_rarely_paired_without_a_distant_shared_ngram():
    windows = np.random.default_rng(0).integers(3, 1 << 16, (2000, 142), np.uint16)
    windows[:, 60:100] = windows[0, 60:100]
    windows[1500, 110:113] = windows[700, 110:113]
    is_query = np.repeat([True, False], 2000)
    ranks = np.tile(np.arange(2000), 2)
    index = second_runs._RareNgramIndex(
        np.vstack([windows, windows]), np.zeros(4000, np.int64), is_query, 50
    )
    candidate_batches = index.meetings(
        np.flatnonzero(is_query), np.flatnonzero(~is_query), ranks
    )
    pairs = [
        pair
        for query_rows, source_rows in candidate_batches
        for pair in zip(ranks[query_rows], ranks[source_rows])
    ]
    # A few of the two million pairs have matching fingerprints next to the shared line by chance.
    assert (1500, 700) in pairs and len(pairs) < 200


@pytest.mark.parametrize(
    "longest_run, longest_gap", [(6, 2), (12, 4), (12, 8), (30, 8), (30, 14)]
)
def test_prefilter_accepts_at_least_one_match_of_an_aligned_passage(
    longest_run, longest_gap
):
    rng = random.Random(longest_run * longest_gap)
    n_aligned = 0
    for _ in range(60):
        unused = rng.sample(range(3, 1 << 16), 1000)
        words, source, chain = unused[:71], unused[71:142], []
        while sum(match.length for match in chain) < 50:
            run = [unused.pop() for _ in range(rng.randint(3, longest_run))]
            chain.append(Match(len(words), len(source), len(run)))
            for text, min_gap in zip((words, source), rng.sample([0, 1], 2)):
                text += run + [
                    unused.pop() for _ in range(rng.randint(min_gap, longest_gap))
                ]
        words, source = words + unused[142:213], source + unused[213:284]
        if any(
            alignment.equal_words >= 50
            for alignment in align_chain(words, source, chain)
        ):
            query_windows = np.array(
                [words[match.start - 71 : match.start + 71] for match in chain],
                np.uint16,
            )
            source_windows = np.array(
                [source[match.origin - 71 : match.origin + 71] for match in chain],
                np.uint16,
            )
            assert may_align(query_windows, source_windows, 50, 21).any()
            n_aligned += 1
    assert n_aligned


def test_exact_duplicates_do_not_mask_subsequent_near_duplicates(spark):
    sources = [random_words(79, (i, "followed")) for i in range(10)]
    duplicated_words = random_words(900, "copied")
    texts = [
        duplicated_words,
        *sources,
        *(
            text
            for words in sources
            for text in (duplicated_words, with_every_changed(words, 5))
        ),
    ]
    removed_counts = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, list(map(" ".join, texts)))),
        "n_removed_words",
    )
    assert removed_counts == [0] * 11 + [900, 79] * 10


def test_skips_edit_distance_for_texts_sharing_only_scattered_phrases_or_a_repeated_word(
    monkeypatch,
):
    input_sizes = []
    original_equal_by_edits = surroundings._equal_by_edits
    monkeypatch.setattr(
        surroundings,
        "_equal_by_edits",
        lambda *args: input_sizes.append(args[0].size)
        or original_equal_by_edits(*args),
    )
    query_windows, source_windows = np.random.default_rng(0).integers(
        4, 1 << 16, (2, 200, 142), np.uint16
    )
    for start in (10, 71, 120):
        source_windows[:100, start : start + 8] = query_windows[:100, start : start + 8]
    query_windows[100:, 20:38] = query_windows[100:, 71:89] = source_windows[100:] = 3
    assert not may_align(query_windows, source_windows, 50, 21).any()
    assert sum(input_sizes) == 0


@pytest.mark.parametrize("equal_words, edits", [(50, 21), (25, 10)])
@pytest.mark.parametrize(
    "kinds, dtype",
    [(6, np.uint8), (20, np.uint8), (256, np.uint8), (1 << 16, np.uint16)],
)
def test_pruning_bounds_never_reject_a_match_accepted_by_edit_distance(
    monkeypatch, kinds, dtype, equal_words, edits
):
    rng = np.random.default_rng(kinds)
    shape = (3000, 2 * (equal_words + edits))
    query_windows, noise = rng.integers(0, kinds, (2, *shape), dtype)
    drift = np.cumsum(rng.integers(-6, 7, shape) * (rng.random(shape) < 0.03), axis=1)
    positions = (np.arange(shape[1]) + drift - drift[:, [shape[1] // 2]]).clip(
        0, shape[1] - 1
    )
    is_changed = (
        np.cumsum(rng.random(shape) < rng.random((shape[0], 1)) ** 2 / 2, axis=1) % 3
        > 0
    )
    source_windows = np.where(
        is_changed, noise, np.take_along_axis(query_windows, positions, axis=1)
    )
    accepted = may_align(query_windows, source_windows, equal_words, edits)
    monkeypatch.setattr(surroundings, "_MASK_BITS", 0)
    assert (
        accepted.tolist()
        == may_align(query_windows, source_windows, equal_words, edits).tolist()
    )
    assert accepted.any() and not accepted.all()


def test_single_match_is_pruned_only_if_it_cannot_extend_to_a_passage():
    rng, outcomes = random.Random(1), set()
    for _ in range(300):
        source, low, high = list(range(200)), rng.randint(55, 95), rng.randint(105, 145)
        changed = set(rng.sample(range(200), 6)) - set(range(95, 105))
        words = [
            word if low <= word < high and word not in changed else ~word
            for word in source
        ]
        has_passage = any(
            alignment.equal_words >= 50
            for alignment in align_chain(words, source, [Match(95, 95, 10)])
        )
        outcomes.add(
            (
                has_passage,
                surroundings.may_extend_to_passage(
                    *map(np.array, (words, source, [95], [95], [10])), 50
                ).item(),
            )
        )
    assert outcomes == {(True, True), (False, True), (False, False)}


def test_argsort_is_stable_for_hashes_differing_only_in_low_bits():
    hashes = (np.random.default_rng(0).integers(-9, 9, (1000, 2)) << [58, 0]).sum(
        axis=1
    )
    assert (
        cells.argsort_hashes(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )
