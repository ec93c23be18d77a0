"""Histogram-based gradient-boosted decision trees for binary classification, using Newton steps.

See Friedman, "Greedy Function Approximation: A Gradient Boosting Machine" (2001). The trees are
plain arrays, so the task that parses a page can also score it without shuffling DOM nodes.
"""

from typing import NamedTuple

import numpy as np

from tunelens.llm.batches import sigmoid

_NUM_BINS = 32
_L2_REGULARIZATION = 3.0
_ROW_SAMPLE_FRACTION = 0.3
_FEATURE_SAMPLE_FRACTION = 0.5


class BoostedTrees(NamedTuple):
    """Complete trees, one per row. Node ``n`` routes values above its threshold to ``2n + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's log odds by summing its leaf values across all trees."""
        values = samples.T.ravel()
        rows = np.arange(len(samples))
        total = np.zeros(len(samples))
        for features, thresholds, leaves in zip(*self):
            nodes = np.zeros(len(samples), np.intp)
            offsets = features * len(samples)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes + 1 + (values[offsets[nodes] + rows] > thresholds[nodes])
                )
            total += leaves[nodes - len(features)]
        return total


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 110,
    depth: int = 6,
    learning_rate: float = 0.25,
    seed: int = 0,
) -> BoostedTrees:
    """Fit boosted trees to minimize logistic loss, subsampling rows and features for each tree.

    If ``samples`` is empty, the model predicts log odds of 0 for every input.
    """
    split_shape = (trees, 2**depth - 1)
    model = BoostedTrees(
        np.zeros(split_shape, np.intp),
        np.zeros(split_shape, np.float32),
        np.zeros((trees, 2**depth)),
    )
    if not len(samples):
        return model
    samples = np.asfortranarray(samples)
    bin_edges = np.quantile(
        samples, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=0, method="lower"
    ).T
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], np.uint8
    )

    rng = np.random.default_rng(seed)
    log_odds = np.zeros(len(samples))
    for tree in range(trees):
        rows = np.flatnonzero(rng.random(len(samples)) < _ROW_SAMPLE_FRACTION)
        feature_subset = rng.permutation(len(binned))[
            : int(np.ceil(_FEATURE_SAMPLE_FRACTION * len(binned)))
        ]
        predicted = sigmoid(log_odds[rows])
        residuals = labels[rows] - predicted
        hessians = predicted * (1 - predicted)
        split_features, bins, leaves = _grow_tree(
            binned[np.ix_(feature_subset, rows)], residuals, hessians, depth
        )
        model.features[tree] = feature_subset[split_features]
        model.thresholds[tree] = bin_edges[feature_subset[split_features], bins]
        model.leaves[tree] = learning_rate * leaves
        log_odds += BoostedTrees(*(array[tree : tree + 1] for array in model)).log_odds(
            samples
        )
    return model


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, split bins and leaf values.

    Splits are in level order. A split bin is the highest bin routed to the left child.
    """
    nodes, rows = np.zeros(len(residuals), np.intp), np.arange(len(residuals))
    splits = []
    for level in range(depth):
        histogram_indices = nodes * _NUM_BINS + binned
        residual_sum, hessian_sum = (
            np.array(
                [
                    np.bincount(indices, weights, _NUM_BINS << level)
                    for indices in histogram_indices
                ]
            )
            .reshape(len(binned), -1, _NUM_BINS)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        gains = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
        gains += (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION
        )
        features, bins = np.divmod(
            gains.swapaxes(0, 1).reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        splits.append([features, bins])
        nodes = 2 * nodes + (binned[features[nodes], rows] > bins[nodes])
    residual_sum, hessian_sum = (
        np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
    )
    return *np.hstack(splits), residual_sum / (hessian_sum + _L2_REGULARIZATION)
