"""Tests for the masked language model: numerical correctness and training on a synthetic grammar."""

import random

import numpy as np
import pytest

from lateline.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from lateline.llm.window_network import WindowNetwork
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents_df,
    random_words,
    random_text,
    with_conflicting_columns,
)

NETWORK = WindowNetwork(classes=6, reach=2, embedding=8, hidden=16)
WORDS = random_words(30, "grammar")
TRAINING_PARAMS = dict(network=NETWORK, rounds=2, mask_rate=1.0, shard_tokens=20_000)


def make_grammatical_text(seed, length=40):
    """Return a word sequence in which each word is followed by one of the next two in ``WORDS``."""
    indices = np.cumsum(random.Random(seed).choices([1, 2], k=length)) + seed
    return [WORDS[index % len(WORDS)] for index in indices]


@pytest.fixture(scope="module")
def training(spark):
    texts = [" ".join(make_grammatical_text(seed)) for seed in range(2500)]
    return with_conflicting_columns(
        make_documents_df(spark, [*texts, None, "", *texts[:1] * 100])
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_masked_model(training, **TRAINING_PARAMS)


@pytest.fixture
def weights():
    return np.random.default_rng(0).normal(
        0, 0.3, len(NETWORK.initial_weights(np.ones(36), 0))
    )


def test_token_probabilities_sum_to_one(weights):
    inputs_per_token = (
        NETWORK.lay_out(np.array([5, token, 9]), np.array([0, 3]))
        for token in range(36)
    )
    assert sum(
        np.exp(NETWORK.log_probabilities(weights, *inputs)[1])
        for inputs in inputs_per_token
    ) == pytest.approx(1)


def test_context_is_bidirectional_and_stops_at_document_boundaries(weights):
    tokens = np.arange(2, 11)
    offsets = np.array([0, 6, 9])
    baseline = NETWORK.log_probabilities(weights, *NETWORK.lay_out(tokens, offsets))
    tokens[4] = 30
    changed = (
        NETWORK.log_probabilities(weights, *NETWORK.lay_out(tokens, offsets))
        != baseline
    )
    assert np.flatnonzero(changed).tolist() == [2, 3, 4, 5]


def test_gradient_matches_finite_differences(weights):
    inputs = NETWORK.lay_out(np.array([7, 3, 7, 35, 1, 7, 20]), np.array([0, 5, 7]))

    def loss(perturbed_weights):
        return -NETWORK.log_probabilities(perturbed_weights, *inputs).sum()

    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-5
        for step in np.eye(len(weights)) * 1e-5
    ]
    assert NETWORK.gradient(weights, *inputs) == pytest.approx(expected, abs=1e-6)


def test_perplexity_increases_from_grammatical_to_shuffled_to_unknown_words(
    spark, model
):
    unseen = [make_grammatical_text(seed) for seed in range(5000, 5020)]
    shuffled = [random.Random(1).sample(words, len(words)) for words in unseen]
    texts = [*map(" ".join, unseen + shuffled), random_text(40, "unknown")]
    perplexities = collect_by_doc_id(
        score_pseudo_likelihood(make_documents_df(spark, texts), model),
        "pseudo_perplexity",
    )
    assert (
        max(perplexities[:20]) < 3
        and 30 < min(perplexities[20:40])
        and max(perplexities) == perplexities[40]
    )


def test_likelihood_depends_on_word_and_letter_order_of_unseen_words(spark, model):
    texts = ["bolt maker", "maker bolt", "blot maker"]
    docs_df = make_documents_df(
        spark, [f"{WORDS[0]} {text} {WORDS[3]}" for text in texts]
    )
    assert (
        np.diff(
            sorted(
                collect_by_doc_id(
                    score_pseudo_likelihood(docs_df, model), "log_likelihood"
                )
            )
        ).min()
        > 1e-3
    )


def test_learns_grammar_of_rare_words_split_into_subwords(spark, training):
    frequent_words_df = make_documents_df(
        spark, [" ".join(random_words(40, "frequent", "quxz") * 10)] * 1000
    )
    model = fit_masked_model(
        training.select("text").union(frequent_words_df.select("text")),
        **TRAINING_PARAMS,
    )
    unseen = [make_grammatical_text(seed) for seed in range(5000, 5020)]
    texts = list(
        map(
            " ".join,
            unseen + [random.Random(1).sample(words, len(words)) for words in unseen],
        )
    )
    perplexities = collect_by_doc_id(
        score_pseudo_likelihood(make_documents_df(spark, texts), model),
        "pseudo_perplexity",
    )
    assert max(perplexities[:20]) < min(perplexities[20:])


def test_model_is_independent_of_partitioning(training, model):
    assert fit_masked_model(
        training.repartition(7), **TRAINING_PARAMS
    ).weights == pytest.approx(model.weights, abs=1e-3)


def test_scores_null_empty_duplicate_and_very_long_texts(spark, model):
    long_text = " ".join(make_grammatical_text(1, 150_000))
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(None, None), (1, ""), (2, " \n"), (3, long_text), (3, long_text)]
        )
    )
    scored_df = score_pseudo_likelihood(docs_df, model)
    assert collect_by_doc_id(scored_df, "n_tokens") == [0, 0, 0, 150_000, 150_000]
    *empty_scores, long_text_score, duplicate_score = collect_by_doc_id(
        scored_df, "log_likelihood"
    )
    assert (
        empty_scores == [0] * 3
        and long_text_score == pytest.approx(duplicate_score)
        and long_text_score < 0
    )
    assert collect_by_doc_id(scored_df, "pseudo_perplexity")[:3] == [None] * 3
