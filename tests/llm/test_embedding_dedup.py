"""Test binary-code similarity estimates and the resulting links against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from lateline.llm.binary_codes import Codes, normalize_vectors
from lateline.llm.embedding_dedup import cluster_embeddings
from tests.llm.texts import with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import make_df


def make_embeddings_df(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", list(rows))


def make_vectors_at_cosine(unit_vectors, cosines, rng):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        unit_vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]
    )


def reference_adjacency_matrix(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)


@pytest.mark.parametrize("dimension", [3, 64, 300])
@pytest.mark.parametrize("cosine", [0.0, 0.95])
def test_estimates_are_unbiased_and_within_error_bounds(dimension, cosine):
    rng = np.random.default_rng(0)
    left_vector = normalize_vectors(rng.normal(size=(1, dimension)))
    right_vector = make_vectors_at_cosine(left_vector, np.array([cosine]), rng)
    code_pairs = [
        (Codes.of(left_vector, seed), Codes.of(right_vector, seed))
        for seed in range(60)
    ]
    errors = np.array(
        [left.estimates(right)[0, 0] - cosine for left, right in code_pairs]
    )
    deviation = np.mean(
        [left.deviations(right, cosine)[0] for left, right in code_pairs]
    )
    assert abs(errors.mean()) < 3.5 * deviation / math.sqrt(len(errors))
    assert 0.5 * deviation < errors.std() < 1.3 * deviation < 0.07


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_vectors(rng.normal(size=(1500, 32)))
    matrix = np.vstack(
        [
            unit_vectors,
            7
            * make_vectors_at_cosine(unit_vectors, np.tile([0.9501, 0.9499], 750), rng),
        ]
    )
    result = np.array(
        sorted(
            collect_tuples(
                cluster_embeddings(
                    make_embeddings_df(spark, enumerate(matrix.tolist())),
                    block_size=200,
                )
            )
        )
    )
    expected = reference_adjacency_matrix(matrix).sum(axis=1)
    assert (result[:, 1] <= expected).all()
    assert result[:, 1].sum() >= 0.99 * expected.sum() > 1000


def test_counts_each_link_once_for_oversized_cluster_duplicates_and_chain(spark):
    rng = np.random.default_rng(2)
    centre = normalize_vectors(rng.normal(size=(1, 16)))
    cluster = make_vectors_at_cosine(
        np.repeat(centre, 150, axis=0), rng.uniform(0.985, 1, 150), rng
    )
    chain = np.pad(
        [[math.cos(step / 5), math.sin(step / 5)] for step in range(12)],
        ((0, 0), (0, 14)),
    )
    matrix = rng.permutation(
        np.vstack(
            [
                cluster,
                cluster[:20],
                np.repeat(centre, 100, axis=0),
                chain,
                np.eye(16)[2:],
            ]
        )
    )
    adjacency = reference_adjacency_matrix(matrix)
    component_ids = (
        np.linalg.matrix_power(adjacency | np.eye(len(matrix), dtype=bool), 16)
        .argmax(axis=1)
        .tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(matrix))
    ]
    assert_same_rows(
        cluster_embeddings(
            make_embeddings_df(spark, enumerate(matrix.tolist())), block_size=40
        ),
        expected,
    )


def test_handles_edge_case_vectors_and_ids_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3e-200, 4e-200]),
        *[(21, [3e200, 4e200])] * 2,
        (None, [3.0, 4.0]),
    ]
    rows += [
        (30, [3.0, 4.0, 0.0]),
        (40, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (41, [19.0, 5.0, 3.0, 2.0, 1.0]),
    ]
    expected = [(n, 0, n, True) for n in (*range(12), 30)] + [
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
    ]
    expected += [(None, 0, None, True), (40, 1, 40, True), (41, 1, 40, False)]
    assert_same_rows(
        cluster_embeddings(with_conflicting_columns(make_embeddings_df(spark, rows))),
        expected,
    )
