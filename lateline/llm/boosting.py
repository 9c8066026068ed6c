"""Gradient-boosted trees and isotonic calibration, trained on a bounded sample of dense feature vectors."""

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per row. The children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.bias + self.leaves[tree_ids, nodes - num_splits].sum(axis=1)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from scores to probabilities, constant outside the fitted range."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits. Ties go to the first split."""
    bin_edges = np.array([_compute_bin_thresholds(column) for column in rows.T])
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_splits = 2**depth - 1
    features, split_bins = np.zeros((2, num_trees, num_splits), np.intp)
    leaves = np.zeros((num_trees, num_splits + 1))
    log_odds = np.full(len(rows), bias)
    for tree in range(num_trees):
        predicted = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(rows), np.intp)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, width, residuals, hessians
            )
            (
                features[tree, width - 1 : 2 * width - 1],
                split_bins[tree, width - 1 : 2 * width - 1],
            ) = (feature, split_bin)
            nodes = 2 * nodes + (
                bins[np.arange(len(rows)), feature[nodes]] > split_bin[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, num_splits + 1)
            for weights in (residuals, hessians)
        )
        leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
        log_odds += leaves[tree, nodes]
    return BoostedTrees(bias, features, bin_edges[features, split_bins], leaves)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression with the pool adjacent violators algorithm. Empty input maps every score to 0."""
    values, groups, sizes = np.unique(scores, return_inverse=True, return_counts=True)
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, size in zip(values, np.bincount(groups, labels), sizes):
        low = high
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((low, high, positives, size))
    points = {
        score: positives / size
        for low, high, positives, size in pools
        for score in (low, high)
    } or {0.0: 0.0}
    return Calibration(np.array(list(points)), np.array(list(points.values())))


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return quantile thresholds midway between distinct values. Quantiles skip the minimum, which often dominates."""
    values = np.unique(column)
    if len(values) < 2:
        return np.full(_MAX_BINS, np.inf)
    quantiles = np.quantile(
        column[column > values[0]], np.arange(_MAX_BINS) / _MAX_BINS, method="lower"
    )
    return (quantiles + values[np.searchsorted(values, quantiles) - 1]) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the last bin of the left child."""
    shape = width, bins.shape[1], _MAX_BINS + 1
    flat_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + bins
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(flat_indices, np.repeat(weights, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    left = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION)
    right = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _L2_REGULARIZATION
    )
    return np.divmod(
        (left + right)[..., :-1].reshape(width, -1).round(9).argmax(axis=1), _MAX_BINS
    )
