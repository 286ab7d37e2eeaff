"""Histogram-based gradient boosting on class counts per cell (a combination of feature bins).

The algorithm follows MLlib's ``GBTClassifier``. The first tree fits the labels encoded as -1 and 1,
later trees fit the log loss gradient, and each split maximizes variance reduction.

This module is pickled by value for Python workers, so executors need only NumPy.
"""

from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np

STEP_SIZE = 0.1

_MIN_GAIN = np.finfo(float).eps


def fit_boosted_trees(
    bins: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    n_words: Sequence[int],
    boosting: SimpleNamespace,
) -> Iterator[dict[str, np.ndarray]]:
    """Fit the ensemble and yield each tree's nodes in columnar form.

    ``bins`` has one row per feature, with categorical features first.
    """
    splits = _build_candidate_splits(bins, n_words)
    n_rows = positives + negatives
    # Multiples of this unit sum exactly, so equivalent splits tie regardless of cell order.
    unit = 2.0 ** (np.frexp(4 * n_rows.sum())[1] - 52)
    margin = np.zeros(len(n_rows))
    pos_grad = 1.0
    neg_grad = 1.0
    for tree_no in range(boosting.max_iter):
        sums = np.rint((positives * pos_grad - negatives * neg_grad) / unit) * unit
        levels, leaf = _grow_tree(splits, np.array([n_rows, sums]), boosting)
        moments = n_rows, sums, positives * pos_grad**2 + negatives * neg_grad**2
        nodes = _build_node_columns(
            splits, levels, np.array([np.bincount(leaf, moment) for moment in moments])
        )
        yield nodes | {"tree_no": np.full(len(nodes["node_no"]), tree_no)}
        margin += (STEP_SIZE if tree_no else 1.0) * nodes["prediction"][leaf]
        pos_grad = 4 / (1 + np.exp(2 * margin))
        neg_grad = 4 / (1 + np.exp(-2 * margin))


def _build_candidate_splits(
    bins: np.ndarray, n_words: Sequence[int]
) -> SimpleNamespace:
    """Assign a code and a candidate split to each observed bin.

    Split ``c`` tests one ``slot`` of the input vector and sends codes ``first[c]`` through ``c``
    left. Out-of-vocabulary text values get slot -1 and cannot be split on.
    """
    codes = np.empty(bins.shape, np.int32)
    candidates = []
    n_codes = 0
    n_slots = 0
    for feature, column in enumerate(bins):
        values, inverse = np.unique(column, return_inverse=True)
        codes[feature], feature_codes = n_codes + inverse, n_codes + np.arange(
            len(values)
        )
        if feature < len(n_words):
            width = n_words[feature]
            first = feature_codes
            split_value = 1.0
            slot = np.where(values < width, n_slots + values.astype(int), -1)
        else:
            width, first, slot = 1, n_codes, n_slots
            split_value = (values + np.append(values[1:], values[-1])) / 2
        candidates.append(
            np.broadcast_arrays(
                np.full(len(feature_codes), feature), first, slot, split_value
            )
        )
        n_codes = n_codes + len(feature_codes)
        n_slots = n_slots + width
    feature, first, slot, split_value = map(np.concatenate, zip(*candidates))
    return SimpleNamespace(
        codes=codes, feature=feature, first=first, slot=slot, test=split_value
    )


def _grow_tree(
    splits: SimpleNamespace, cell_stats: np.ndarray, boosting: SimpleNamespace
) -> tuple[list[np.ndarray], np.ndarray]:
    """Grow one tree and return each level's splits (-1 for a leaf) and each cell's leaf index.

    Nodes are numbered level by level, with all left children before all right children. Only the
    smaller child's histogram is built; its sibling's is derived by subtraction from the parent's.
    """
    n_cells = cell_stats.shape[1]
    cells = np.arange(n_cells)
    node = np.zeros(n_cells, int)
    leaf = np.zeros(n_cells, int)
    histograms = _build_histograms(splits, cell_stats, cells, node, 1)
    levels = []
    level_offset = 0
    width = 1
    while len(levels) < boosting.max_depth and width:
        best, left_is_smaller = _find_best_splits(
            splits, histograms, boosting.min_instances
        )
        levels.append(best)
        parents = np.flatnonzero(best >= 0)
        if len(parents) < width:
            is_active = (best >= 0)[node]
            leaf[cells[~is_active]] = level_offset + node[~is_active]
            cells = cells[is_active]
            node = (np.cumsum(best >= 0) - 1)[node[is_active]]
        best = best[parents]
        left_is_smaller = left_is_smaller[parents]
        code = splits.codes.take((splits.feature[best] * n_cells)[node] + cells)
        goes_left = (splits.first[best][node] <= code) & (code <= best[node])
        if len(levels) < boosting.max_depth:
            smaller_idx = np.flatnonzero(goes_left == left_is_smaller[node])
            smaller_hist = _build_histograms(
                splits, cell_stats, cells[smaller_idx], node[smaller_idx], len(parents)
            )
            parent_hist = histograms.take(parents, axis=1)
            left_hist = np.where(
                left_is_smaller[:, None], smaller_hist, parent_hist - smaller_hist
            )
            histograms = np.concatenate([left_hist, parent_hist - left_hist], axis=1)
        node += ~goes_left * len(parents)
        level_offset = level_offset + width
        width = 2 * len(parents)
    leaf[cells] = level_offset + node
    return [*levels, np.full(width, -1)], leaf


def _build_histograms(
    splits: SimpleNamespace,
    cell_stats: np.ndarray,
    cells: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Aggregate the row counts and target sums of the given ``cells`` by node and code."""
    n_features = len(splits.codes)
    n_codes = len(splits.slot)
    flat_indices = (splits.codes.take(cells, axis=1) + node * n_codes).ravel()
    tiled_stats = np.tile(cell_stats.take(cells, axis=1), n_features)
    totals = [
        np.bincount(flat_indices, weights, n_nodes * n_codes) for weights in tiled_stats
    ]
    return np.reshape(totals, (2, n_nodes, n_codes))


def _find_best_splits(
    splits: SimpleNamespace, histograms: np.ndarray, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split (-1 if none) and whether its left child is the smaller one.

    Ties in gain resolve to the first candidate.
    """
    left_stats = histograms.copy()
    for first, length in zip(*np.unique(splits.first, return_counts=True)):
        if length > 1:
            left_stats[..., first : first + length] = histograms[
                ..., first : first + length
            ].cumsum(axis=2)
    node_totals = histograms[..., : np.sum(splits.feature == 0)].sum(
        axis=2, keepdims=True
    )
    (n_left, sum_left), (n_right, sum_right) = left_stats, node_totals - left_stats
    is_valid = (n_left >= min_rows) & (n_right >= min_rows) & (splits.slot >= 0)
    gains = (
        is_valid
        * (sum_left * n_right - sum_right * n_left) ** 2
        / (n_left * n_right).clip(1)
    )
    best = np.arange(len(gains)), gains.argmax(axis=1)
    exceeds_min_gain = gains[best] > _MIN_GAIN * node_totals[0, :, 0] ** 2
    return np.where(exceeds_min_gain, best[1], -1), n_left[best] <= n_right[best]


def _build_node_columns(
    splits: SimpleNamespace, levels: list[np.ndarray], moments: np.ndarray
) -> dict[str, np.ndarray]:
    """Aggregate leaf ``moments`` up to the root and number the nodes in depth-first order."""
    split = np.concatenate(levels)
    level_ends = np.cumsum([len(level) for level in levels])
    internal_nodes = [
        end - len(level) + np.flatnonzero(level >= 0)
        for level, end in zip(levels, level_ends)
    ]
    left, right = np.full((2, len(split)), -1)
    subtree_size = np.ones(len(split), int)
    node_no = np.zeros(len(split), int)
    for parents, end in zip(internal_nodes[::-1], level_ends[::-1]):
        left[parents], right[parents] = end + np.arange(2 * len(parents)).reshape(2, -1)
        moments[:, parents] = moments[:, left[parents]] + moments[:, right[parents]]
        subtree_size[parents] += (
            subtree_size[left[parents]] + subtree_size[right[parents]]
        )
    for parents in internal_nodes:
        node_no[left[parents]] = node_no[parents] + 1
        node_no[right[parents]] = node_no[parents] + 1 + subtree_size[left[parents]]

    n_rows, sums, sum_squares = moments
    mean = sums / n_rows
    gain = (mean[left] - mean[right]) ** 2 * n_rows[left] * n_rows[right] / n_rows**2
    split_cols = {"slot": splits.slot[split], "test": splits.test[split], "gain": gain}
    split_cols |= {"left_no": node_no[left], "right_no": node_no[right]}
    nodes = dict(
        node_no=node_no, n_rows=n_rows, sums=sums, squares=sum_squares, prediction=mean
    )
    return nodes | {
        name: np.where(split >= 0, values, -1) for name, values in split_cols.items()
    }
