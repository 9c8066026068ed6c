"""Tests for the toxicity classifier and its components. The insults are synthetic test data and target no one."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lateline.llm import corpus, queries
from lateline.llm.boosting import fit_calibration, fit_trees
from lateline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from lateline.llm.toxicity_features import FEATURES, Lexicon, TextProfile
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support.rows import make_df

VOCABULARY = random_words(300, "common")


def make_text_with_insults(n_insults, seed, length=60):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=length) + [
        f"zuxq{suffix}" for suffix in random_words(n_insults, seed)
    ]
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def test_features_match_hand_computed_values():
    texts = ["You are an id1ot, so stuuupid!", "", "idiot", "you", "grumpy grump"]
    features = TextProfile(pa.array(texts)).features(Lexicon(wide=("grum*",)))
    toxic, empty, insult_only, pronoun_only, stemmed = (
        dict(zip(FEATURES, row)) for row in features
    )
    assert toxic == {
        "core_hits": 2,
        "distinct_hits": 2,
        "core_density": 2 / 6,
        "wide_density": 0,
        "insult_density": 2 / 6,
        "second_person_density": 1 / 6,
        "second_person_proximity": 1 / 3,
        "capital_rate": 1 / 31,
        "punctuation_rate": 2 / 31,
        "exclamation_rate": 1 / 31,
        "obfuscation_rate": 3 / 6,
        "words": 6,
    }
    assert not any(empty.values()) and stemmed["wide_density"] == 1
    assert (
        insult_only["second_person_proximity"]
        == pronoun_only["second_person_proximity"]
        == 0
    )


def test_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.4) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:2000], labels[:2000].astype(int))
    assert ((trees.log_odds(features[2000:]) > 0) == labels[2000:]).mean() > 0.96


def test_calibration_matches_isotonic_regression_min_max_formula():
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 15, 200).astype(float)
    labels = (rng.random(200) < scores / 15).astype(int)

    def positive_rate(low, high):
        return labels[(scores >= low) & (scores <= high)].mean()

    expected = [
        max(
            min(positive_rate(low, high) for high in range(score, 15))
            for low in range(score + 1)
        )
        for score in range(15)
    ]
    assert fit_calibration(scores, labels)(np.arange(15)) == pytest.approx(expected)


def test_held_out_precision_recall_and_calibration(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        corpus.read_labels(spark, sample_dir), "doc_id"
    )
    true_positives = F.sum(F.col("toxic") * F.col("predicted"))
    squared_error = (F.col("score") - F.col("toxic")) ** 2
    metrics = (
        true_positives / F.sum("predicted"),
        true_positives / F.sum("toxic"),
        F.avg(squared_error),
    )
    precision, recall, brier_score = scored_df.filter("held_out").agg(*metrics).first()
    assert precision > 0.9 and recall > 0.8 and brier_score < 0.03


def test_learns_new_insults_from_noisy_labels_and_detects_them_at_any_position(spark):
    training_rows = [
        (n, make_text_with_insults(3 * (n % 5 == 0), n)) for n in range(200)
    ] + [(None, "x"), (200, None), (201, "")]
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (200, 0),
        (201, 0),
        (999, 1),
    ]
    model = fit_toxicity(
        with_conflicting_columns(make_documents_df(spark, training_rows * 2)),
        make_labels_df(spark, label_rows),
    )
    assert any(term.startswith("zux") for term in model.lexicon.core)

    long_text = make_text_with_insults(0, 7, 50_000)
    texts = [
        None,
        "",
        make_text_with_insults(0, 1000),
        long_text,
        make_text_with_insults(3, 1001),
        f"{long_text} {make_text_with_insults(2500, 8, 0)}",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (2, texts[2])])
    )
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert (
        collect_by_doc_id(filtered_df, "doc_id") == [0, 1, 2, 2, 3]
        and filtered_df.columns == docs_df.columns
    )


@pytest.mark.parametrize("known", [[], [(0, 1), (1, 1)]])
def test_empty_or_single_class_labels_yield_zero_toxicity(spark, known):
    docs_df = make_documents_df(spark, ["you idiot", "good morning"])
    assert collect_by_doc_id(
        score_toxicity(docs_df, fit_toxicity(docs_df, make_labels_df(spark, known))),
        "toxicity",
    ) == [0, 0]
