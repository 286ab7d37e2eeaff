"""Compile a model's node rows into the bitmasks that ``tree_arrays`` uses for scoring."""

from collections.abc import Sequence
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyerlens.operators.tree_arrays import WORD_BITS, codes_of

NO_NODE = -1


class _Paths(NamedTuple):
    """Decision paths starting at a root, stored as parallel arrays with one entry per path."""

    tree: np.ndarray
    last_node: np.ndarray
    allowed_codes: np.ndarray
    credits: np.ndarray

    def where(self, mask: np.ndarray) -> "_Paths":
        return _Paths(*(field[mask] for field in self))


def compile_trees(
    nodes: pa.Table, features: Sequence[str], text_features: Sequence[str]
) -> SimpleNamespace | None:
    """Build a model's bitmasks and each path's terminal node, value and feature contributions.

    Returns None if shared child nodes cause the path count to far exceed the node count.
    """
    nodes = nodes.sort_by(
        [("tree_no", "ascending"), ("node_no", "ascending")]
    ).combine_chunks()
    node_feature = (
        pc.index_in(nodes["feature"], pa.array(features)).fill_null(-1).to_numpy()
    )
    splits = [
        (
            _compile_categorical_splits
            if name in text_features
            else _compile_numeric_splits
        )(nodes, node_feature == index)
        for index, name in enumerate(features)
    ]
    levels, goes_left = zip(*splits)
    n_codes = [len(values) + 1 for values in levels]
    paths = _enumerate_paths(nodes, node_feature, n_codes, np.hstack(goes_left))
    if paths is None:
        return None

    path_indices = _align_paths_to_words(paths.tree)
    bits = paths.allowed_codes[path_indices].T & (path_indices >= 0)
    last_node = paths.last_node[path_indices]
    # Append a sentinel entry to act as the terminal node of any tree without a root.
    return SimpleNamespace(
        levels=levels,
        first_code=np.cumsum(n_codes) - n_codes,
        masks=np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
            "<u8"
        ),
        node_no=np.append(nodes["node_no"].to_numpy(), NO_NODE).astype(np.int32)[
            last_node
        ],
        value=np.append(nodes["value"].to_numpy(), 0.0)[last_node],
        credits=paths.credits[path_indices].T.copy(),
    )


def _compile_categorical_splits(
    nodes: pa.Table, own: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a categorical feature's levels and a per-node mask of the codes that go left.

    ``own`` selects the nodes that split on this feature.
    """
    left_values = nodes["left_values"].filter(own).combine_chunks()
    categories = pc.list_flatten(left_values)
    list_indices = (
        pc.list_parent_indices(left_values).filter(categories.is_valid()).to_numpy()
    )
    levels = categories.drop_null().unique()
    goes_left = np.zeros((len(nodes), len(levels) + 1), bool)
    goes_left[
        np.flatnonzero(own)[list_indices], codes_of(levels, categories.drop_null())
    ] = True
    return levels, goes_left


def _compile_numeric_splits(
    nodes: pa.Table, own: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a numeric feature's levels and a per-node mask of the codes that go left.

    ``own`` selects the nodes that split on this feature.
    """
    thresholds = np.where(own, nodes["threshold"].to_numpy(), np.nan)
    levels = np.unique(thresholds[~np.isnan(thresholds)])
    return levels, np.append(levels, np.nan) <= thresholds[:, None]


def _links(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of each root and each node's children, or ``NO_NODE`` if missing."""
    tree_prefix = nodes["tree_no"].to_numpy().astype(np.int64) << 32
    node_keys = tree_prefix + nodes["node_no"].to_numpy()

    def find_rows(keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(node_keys, keys).clip(max=len(nodes) - 1)
        return np.where(node_keys[indices] == keys, indices, NO_NODE)

    left, right = (
        find_rows(tree_prefix + nodes[side].to_numpy())
        for side in ("left_no", "right_no")
    )
    return find_rows(np.unique(tree_prefix)), left, right


def _enumerate_paths(
    nodes: pa.Table,
    node_feature: np.ndarray,
    n_codes: Sequence[int],
    goes_left: np.ndarray,
) -> _Paths | None:
    """Enumerate the reachable paths with a breadth-first traversal of all trees at once."""
    (roots, left, right), value = _links(nodes), nodes["value"].to_numpy()
    code_to_feature = np.repeat(np.arange(len(n_codes)), n_codes)
    root_paths = _Paths(
        tree=np.arange(len(roots)),
        last_node=roots,
        allowed_codes=np.ones((len(roots), sum(n_codes)), bool),
        # The last column holds contributions from nodes with no feature, which send all codes right.
        credits=np.zeros((len(roots), len(n_codes) + 1)),
    )
    completed, frontier = [root_paths.where(roots == NO_NODE)], root_paths.where(
        roots != NO_NODE
    )
    while len(frontier.tree):
        if sum(len(paths.tree) for paths in (*completed, frontier)) > 2 * len(nodes):
            return None
        tree, node, allowed, contribs = frontier
        is_split_feature = code_to_feature == node_feature[node, None].clip(min=0)
        child_paths = []
        for child, branch_mask in (
            (left[node], goes_left[node]),
            (right[node], ~goes_left[node]),
        ):
            child_allowed = allowed & (branch_mask | ~is_split_feature)
            child_contribs = contribs.copy()
            child_contribs[np.arange(len(node)), node_feature[node]] += (
                value[child] - value[node]
            )
            reachable = (child_allowed & is_split_feature).any(axis=1)
            child_paths.append(
                _Paths(tree, child, child_allowed, child_contribs).where(
                    reachable & (child > node)
                )
            )
            completed.append(
                _Paths(tree, node, child_allowed, contribs).where(
                    reachable & (child <= node)
                )
            )
        frontier = _concat_paths(child_paths)
    return _concat_paths(completed)


def _concat_paths(groups: Sequence[_Paths]) -> _Paths:
    return _Paths(*map(np.concatenate, zip(*groups)))


def _align_paths_to_words(tree_indices: np.ndarray) -> np.ndarray:
    """Return path indices in tree order, padded with -1 to align each tree to a 64-bit word."""
    path_counts = np.bincount(tree_indices)
    padding = -path_counts % WORD_BITS
    bit_positions = np.arange(len(tree_indices)) + np.repeat(
        padding.cumsum() - padding, path_counts
    )
    path_indices = np.full(len(tree_indices) + padding.sum(), -1)
    path_indices[bit_positions] = np.argsort(tree_indices, kind="stable")
    return path_indices
