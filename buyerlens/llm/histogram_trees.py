"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters. ``min_leaf_rows`` and the ``l2`` penalty on leaf values limit overfitting."""

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.15
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per array row. Node i has children 2i + 1 and 2i + 2.

    A value above the threshold goes right; a node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict class 1 probabilities, traversing all trees for all samples one level at a time."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, settings: TreeSettings
) -> FlatTrees:
    """Fit trees by Newton boosting on logistic loss. With no samples, the model always predicts 0.5."""
    n_trees = settings.n_trees if len(samples) else 0
    n_leaves = 1 << settings.depth
    model = FlatTrees(
        features=np.zeros((n_trees, n_leaves - 1), np.int64),
        thresholds=np.full((n_trees, n_leaves - 1), np.inf),
        leaves=np.zeros((n_trees, n_leaves)),
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not n_trees:
        return model
    edges = np.array([_bin_edges(column, settings.n_bins) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(samples), model.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(n_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 1 << np.arange(settings.depth):
            features, split_bins = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians, settings
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree, level] = features
            model.thresholds[tree, level] = edges[features, split_bins]
            nodes = 2 * nodes + (
                bins[features[nodes], sample_indices] > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, n_leaves) for weights in (gradients, hessians)
        )
        model.leaves[tree] = (
            settings.learning_rate * gradient_sums / (hessian_sums + settings.l2)
        )
        margins += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges midway between each quantile and the next larger value; the last is infinite."""
    distinct = np.append(np.unique(values).astype(np.float64), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin sent left for each node in a level.

    If no split has a positive gain, all bins go left.
    """
    n_bins = settings.n_bins
    node_offsets = nodes * settings.n_bins
    histograms = np.empty((3, n_nodes, len(bins), n_bins))
    for feature, feature_bins in enumerate(bins):
        flat_indices = node_offsets + feature_bins
        for histogram, weights in zip(histograms, (gradients, hessians, None)):
            histogram[:, feature] = np.bincount(
                flat_indices, weights, n_nodes * n_bins
            ).reshape(-1, n_bins)
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def node_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + settings.l2)

    is_valid_split = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(
        is_valid_split, node_score(left) + node_score(right) - node_score(parent), 0
    ).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
