"""Test that source scheduling is fair and that the corpus can be reconstructed from the mixture's chunks."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from lateline.llm.mixing import (
    build_fair_schedule,
    mix_sources,
    temperature_weighting,
    to_integer_weights,
)
from tests.llm.texts import make_documents_df, random_text, with_conflicting_columns

WEIGHTS = {"hot": 0.2, "books": 0.5, None: 0.3}
ROWS = [
    (
        n,
        f"é\U0001f68c {random_text(n % 23, n)}",
        "aa",
        ["hot", "hot", "hot", "books", None][n % 5],
    )
    for n in range(300)
]


def stream(mixture):
    return sorted(
        mixture.toArrow().to_pylist(),
        key=lambda chunk: (chunk["slot"], chunk["slot_offset"]),
    )


def max_share_deviation(schedule, weights):
    """Return the largest deviation of any source's slot count from its weighted share, over all schedule prefixes."""
    slot_counts, max_deviation = Counter(), 0
    for num_slots, scheduled_source in enumerate(schedule, 1):
        slot_counts[scheduled_source] += 1
        max_deviation = max(
            max_deviation,
            *(
                abs(slot_counts[source] - weight * num_slots)
                for source, weight in weights.items()
            ),
        )
    return max_deviation


@pytest.mark.parametrize("seed", range(20))
def test_share_deviation_stays_below_one_block(seed):
    rng = random.Random(seed)
    shares = [rng.choice([1, 1, 2, 7, 60]) for _ in range(rng.randint(1, 12))]
    schedule = sorted(
        (slot, source)
        for source, slots in enumerate(build_fair_schedule(shares))
        for slot in slots
    )
    assert [slot for slot, _ in schedule] == list(range(sum(shares)))
    weights = {
        source: Fraction(share, sum(shares)) for source, share in enumerate(shares)
    }
    assert max_share_deviation([source for _, source in schedule], weights) < 1


def test_simple_weights_stay_exact_and_deadline_ties_break_by_source_order():
    assert to_integer_weights([0.2, 0.5, 0.3]) == [2, 5, 3] and to_integer_weights(
        [1 / 3] * 3
    ) == [1, 1, 1]
    assert to_integer_weights([1e-9, 2**0.5]) == [1, 100_000]
    assert build_fair_schedule([1, 1, 2]) == [[1], [2], [0, 3]]


def test_mixture_is_fair_at_every_slot_and_contains_every_document(spark):
    chunks = stream(
        mix_sources(make_documents_df(spark, ROWS), WEIGHTS, block_chars=100)
    )
    blocks = defaultdict(str)
    texts = defaultdict(str)
    source_by_slot = {}
    for chunk in chunks:
        assert chunk["release"] <= chunk["slot"] < chunk["deadline"]
        assert chunk["slot_offset"] == len(blocks[chunk["slot"]])
        assert (
            source_by_slot.setdefault(chunk["slot"], chunk["source"]) == chunk["source"]
        )
        blocks[chunk["slot"]] += chunk["text"]
        texts[chunk["doc_id"], chunk["epoch"]] += chunk["text"]
    assert list(blocks) == list(range(len(blocks))) and set(
        map(len, blocks.values())
    ) == {100}
    assert (
        max_share_deviation(
            source_by_slot.values(),
            {source: Fraction(str(weight)) for source, weight in WEIGHTS.items()},
        )
        < 1
    )
    assert [texts[row[0], 0] for row in ROWS] == [row[1] for row in ROWS]

    truncated = mix_sources(
        make_documents_df(spark, ROWS[::-1]).repartition(5),
        WEIGHTS,
        block_chars=100,
        slots=37,
    )
    assert stream(truncated) == [chunk for chunk in chunks if chunk["slot"] < 37]


def test_small_source_repeats_across_epochs_to_fill_its_slots(spark):
    docs = make_documents_df(
        spark, [(0, "ab", None, "tiny"), (1, "x" * 5000, None, "vast")]
    )
    chunks = stream(mix_sources(docs, {"tiny": 1, "vast": 1}, block_chars=100))
    assert "".join(chunk["text"] for chunk in chunks) == ("ab" * 50 + "x" * 100) * 50
    assert [chunk["epoch"] for chunk in chunks if chunk["source"] == "tiny"] == list(
        range(2500)
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (None, "ab", None, "a"),
        (1, "cd", None, "a"),
        (1, "cd", None, "a"),
        (2, "x" * 600_000, None, "long"),
    ]
    rows += [
        (3, None, None, "blank"),
        (4, "", None, "blank"),
        (5, "unwanted", None, "other"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    weights = {"a": 1, "long": 3, "blank": 5, "absent": 9}
    chunks = stream(mix_sources(docs, weights, block_chars=100_000, max_epochs=2))
    assert [chunk["slot"] for chunk in chunks if chunk["source"] == "long"] == [
        0,
        1,
        3,
        4,
        5,
        7,
    ]
    assert (
        sorted(chunk["text"] for chunk in chunks if chunk["source"] != "long")
        == ["ab"] * 2 + ["cd"] * 4
    )
    assert {(chunk["source"], chunk["weight"], chunk["size"]) for chunk in chunks} == {
        ("a", 0.25, "theirs"),
        ("long", 0.75, "theirs"),
    }
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"a": -1})


def test_temperature_weighting_flattens_source_distribution():
    assert temperature_weighting(2)({"large": 900, "small": 100}) == {
        "large": 30,
        "small": 10,
    }
