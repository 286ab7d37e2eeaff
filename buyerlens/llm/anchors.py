"""Minimizer-based text splitting that puts identical byte windows in pieces with the same key.

A window's anchor (its minimizer) is the shorter, fixed-length substring with the smallest hash. It
depends only on the window's content and is usually shared by adjacent windows. A piece is a run of
consecutive windows with the same anchor, keyed by the anchor's hash.
"""

from typing import NamedTuple

import numpy as np

from buyerlens.llm.batches import expand_spans, run_offsets
from buyerlens.llm.hashing import PrefixHashes

# Windows processed per chunk. The low bits of an anchor's sort key store its position in the chunk.
_CHUNK_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Pieces(NamedTuple):
    """Byte spans, each with its anchor's hash (``key``) and offset within the span (``lead``)."""

    key: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lead: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Pieces":
        return Pieces(*(column[indexer] for column in self))


def concat_pieces(parts: list[Pieces]) -> Pieces:
    empty = Pieces(*[np.zeros(0, np.int64)] * len(Pieces._fields))
    return Pieces(*map(np.concatenate, zip(empty, *parts)))


def split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Pieces:
    """Split texts into pieces, ordered by start, covering each window of a text exactly once."""
    n_candidates = 1 << (2 * window_size // 3).bit_length() - 1
    is_valid_start = _window_start_mask(offsets, window_size)
    parts = []
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1]
        hashes = PrefixHashes(chunk).sliding(window_size - n_candidates + 1)
        anchors = _sliding_argmin(hashes, n_candidates)
        anchors[~is_valid_start[chunk_start : chunk_start + len(anchors)]] = -1
        runs = run_offsets(anchors)
        starts, anchors = runs[:-1], anchors[runs[:-1]]
        keys = hashes[anchors].view(np.int64)
        pieces = Pieces(
            keys,
            chunk_start + starts,
            np.diff(runs) + window_size - 1,
            anchors - starts,
        )
        parts.append(pieces.take(anchors >= 0))
    return concat_pieces(parts)


def explode_windows(data: np.ndarray, pieces: Pieces, window_size: int) -> Pieces:
    """Explode ``pieces`` into one piece per window, keyed by the hash of the full window."""
    counts = pieces.length - window_size + 1
    hashes = PrefixHashes(data[expand_spans(pieces.start, pieces.length)])
    positions = expand_spans(np.cumsum(pieces.length) - pieces.length, counts)
    keys = hashes.of(positions, positions + window_size).view(np.int64)
    starts = expand_spans(pieces.start, counts)
    return Pieces(
        keys, starts, np.full_like(starts, window_size), np.zeros_like(starts)
    )


def _window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of byte positions where a window can start without crossing a text boundary."""
    sizes = np.diff(offsets)
    tails = np.minimum(sizes, window_size - 1)
    return np.repeat(
        np.tile([True, False], len(sizes)), np.c_[sizes - tails, tails].ravel()
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window. ``window_size`` must be a power of two."""
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for bit in range(window_size.bit_length() - 1):
        sort_keys = np.minimum(sort_keys[: -(1 << bit)], sort_keys[1 << bit :])
    return (sort_keys & _POSITION_MASK).view(np.int64)
