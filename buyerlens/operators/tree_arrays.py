"""Vectorized tree evaluation over Arrow batches of profiles.

Each feature value is encoded as a *code*: its index into the feature's *levels*, the thresholds or
categories that the model splits on. Each code has a bitmask of the root-to-leaf paths that accept
it. The bitwise AND of a row's masks selects exactly one path per tree, without any branching
(Lucchese et al., "QuickScorer", SIGIR 2015).

This module is pickled by value for Python workers, so executors need only NumPy and PyArrow.
"""

from collections.abc import Iterator, Mapping, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BITS = 64

_WORDS_IN_CACHE = 1 << 15


def evaluate_batch(
    models: Mapping[int, SimpleNamespace],
    output_name: str,
    model_ids: pa.Array,
    columns: Sequence[pa.Array],
) -> pa.Array:
    """Compute the requested output as one list per row, empty if the row's model has no trees."""
    ids = model_ids.to_numpy()
    results, row_indices = [], []
    for model_id in np.unique(ids):
        rows = np.flatnonzero(ids == model_id)
        if model_id in models:
            outputs = _evaluate_trees(
                models[model_id], output_name, [column.take(rows) for column in columns]
            )
        else:
            outputs = np.zeros(
                (len(rows), 0), np.int32 if output_name == "stops" else np.float64
            )
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * outputs.shape[1]
        results.append(pa.ListArray.from_arrays(offsets, outputs.ravel()))
        row_indices.append(rows)
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(row_indices)))


def codes_of(levels: np.ndarray | pa.Array, values: pa.Array) -> np.ndarray:
    """Encode numbers as the count of thresholds below them, and categories as their index.

    Unknown categories are encoded as ``len(levels)``.
    """
    if isinstance(levels, np.ndarray):
        return np.searchsorted(levels, values.to_numpy())
    return pc.index_in(values, levels).fill_null(len(levels)).to_numpy()


def mean_squared_errors(
    trees: SimpleNamespace,
    feature: int,
    code_probs: np.ndarray,
    other_columns: Sequence[pa.Array],
) -> np.ndarray:
    """Compute each row's expected squared error for labels 0 and 1.

    The expectation is over the codes of ``feature``, weighted by ``code_probs``.
    ``other_columns`` holds the values of all other features.
    """
    other_features = [index for index in range(len(trees.levels)) if index != feature]
    codes = [
        codes_of(trees.levels[index], column) + trees.first_code[index]
        for index, column in zip(other_features, other_columns)
    ]
    masks = trees.masks[trees.first_code[feature] + np.flatnonzero(code_probs)]
    is_numeric = isinstance(trees.levels[feature], np.ndarray)
    iter_margins = _margins_per_number if is_numeric else _margins_per_word
    code_probs, chunk_errors = code_probs[code_probs > 0], []
    for margins in iter_margins(
        trees, masks, _iter_path_masks(trees, np.array(codes), len(masks))
    ):
        probability = (1 + np.tanh(margins)) / 2
        errors = [
            ((probability - label) ** 2 * code_probs).sum(axis=1) for label in (0, 1)
        ]
        chunk_errors.append(np.column_stack(errors))
    return np.concatenate(chunk_errors)


def _margins_per_word(
    trees: SimpleNamespace, masks: np.ndarray, chunks: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    for row_masks in chunks:
        yield np.hstack(
            [
                _evaluate_paths(trees, "margin", _decode_paths(row_masks & mask))
                for mask in masks
            ]
        )


def _margins_per_number(
    trees: SimpleNamespace, masks: np.ndarray, chunks: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the margins for each code of a numeric feature, using a difference array.

    Each path accepts a contiguous range of codes, so the margin only changes at range boundaries.
    """
    allowed = _unpack_bits(masks)
    width = len(masks) + 1
    start = allowed.argmax(axis=0)
    end = start + allowed.sum(axis=0)
    for row_masks in chunks:
        row, path = np.divmod(np.flatnonzero(_unpack_bits(row_masks)), len(start))
        increments, decrements = (
            np.bincount(
                row * width + boundary[path], trees.value[path], len(row_masks) * width
            )
            for boundary in (start, end)
        )
        yield (increments - decrements).reshape(-1, width)[:, :-1].cumsum(axis=1)


def _unpack_bits(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed.view(np.uint8), axis=1, bitorder="little").view(bool)


def _evaluate_trees(
    trees: SimpleNamespace, output_name: str, columns: Sequence[pa.Array]
) -> np.ndarray:
    codes = (
        np.array(list(map(codes_of, trees.levels, columns))) + trees.first_code[:, None]
    )
    chunks = _iter_path_masks(trees, codes)
    return np.concatenate(
        [
            _evaluate_paths(trees, output_name, _decode_paths(row_masks))
            for row_masks in chunks
        ]
    )


def _iter_path_masks(
    trees: SimpleNamespace, codes: np.ndarray, width: int = 1
) -> Iterator[np.ndarray]:
    """Yield the AND of each row's masks, chunked to fit the CPU cache at ``width`` results per row."""
    chunk_size = max(1, _WORDS_IN_CACHE // max(trees.masks.shape[1], width))
    for start in range(0, codes.shape[1], chunk_size):
        yield np.bitwise_and.reduce(
            trees.masks.take(codes[:, start : start + chunk_size], 0)
        )


def _decode_paths(row_masks: np.ndarray) -> np.ndarray:
    """Decode each row's bitmask into one path index per tree."""
    word_indices = np.flatnonzero(row_masks != 0).reshape(len(row_masks), -1)
    bit_offsets = (
        word_indices - np.arange(len(row_masks))[:, None] * row_masks.shape[1]
    ) * WORD_BITS
    # Each nonzero word has exactly one bit set, at position popcount(word - 1).
    return bit_offsets + np.bitwise_count(row_masks.take(word_indices) - np.uint64(1))


def _evaluate_paths(
    trees: SimpleNamespace, output_name: str, paths: np.ndarray
) -> np.ndarray:
    """Compute the requested output for each row of ``paths``, which holds one path per tree."""
    match output_name:
        case "margin":
            return trees.value.take(paths).sum(axis=1, keepdims=True)
        case "running_margins":
            return trees.value.take(paths).cumsum(axis=1)
        case "credits":
            return trees.credits.take(paths, axis=1).sum(axis=2).T
        case "stops":
            return trees.node_no.take(paths)
    raise ValueError(f"unknown reading {output_name}")
