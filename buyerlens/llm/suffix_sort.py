"""Suffix sorting using mergesort with prefix-hash comparisons.

Two suffixes are compared by binary searching their hashes for the longest common prefix (LCP), then
comparing the next byte. Because hashes can collide, the final order is verified against the raw
bytes, and the sort is retried with another hash base if verification fails.
"""

from collections.abc import Iterable
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from buyerlens.llm.batches import expand_spans, run_offsets
from buyerlens.llm.hashing import HASH_BASE, PrefixHashes


class Suffixes:
    """Suffixes of ``data`` beginning at ``starts``, truncated to the lengths in ``depths``.

    Methods take arrays of suffix indices. Suffixes being compared must have the same depth.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, depths: np.ndarray, base: int
    ) -> None:
        self._data = data
        self._starts = starts
        self._depths = depths
        self._hashes = PrefixHashes(data, base)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair in bytes, assuming no hash collisions."""
        lcp = self._depths[left]
        left = self._starts[left]
        right = self._starts[right]
        mismatches = np.flatnonzero(~self._agree(left, right, lcp))
        left, right = left[mismatches], right[mismatches]
        low = np.zeros(len(mismatches), np.int64)
        high = lcp[mismatches]
        for _ in range(int(high.max(initial=1) - 1).bit_length()):
            mid = (low + high) >> 1
            is_match = self._agree(left, right, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid)
        lcp[mismatches] = low
        return lcp

    def precede(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` suffix sorts strictly before the corresponding ``right`` suffix."""
        compare_offsets = np.minimum(
            self.common_extension(left, right), self._depths[left] - 1
        )
        left_bytes, right_bytes = (
            self._data[self._starts[side] + compare_offsets] for side in (left, right)
        )
        return left_bytes < right_bytes

    def mergesort(self, offsets: np.ndarray) -> np.ndarray:
        """Return the indices that stably sort the suffixes within each bucket delimited by ``offsets``.

        Merges of the same width are vectorised across all buckets: each suffix in a right run is
        positioned by binary search in the left run, whose suffixes then fill the remaining slots.
        """
        order = np.arange(offsets[-1])
        sizes = np.diff(offsets)
        width = 1
        while width < sizes.max(initial=0):
            n_merges = (sizes + width - 1) // (2 * width)
            merge_indices = expand_spans(np.zeros_like(n_merges), n_merges)
            mids = np.repeat(offsets[:-1], n_merges) + (2 * merge_indices + 1) * width
            lengths = np.minimum(np.repeat(offsets[1:], n_merges) - mids, width)
            needs_merge = self.precede(order[mids], order[mids - 1])
            self._merge(order, mids[needs_merge], lengths[needs_merge], width)
            width *= 2
        return order

    def _merge(
        self, order: np.ndarray, mids: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        right_slots = expand_spans(mids, lengths)
        right_suffixes = order[right_slots]
        low = np.repeat(mids - width, lengths)
        for shift in range(1, width.bit_length() + 1):
            step = max(width >> shift, 1)
            low += step * ~self.precede(right_suffixes, order[low + step - 1])
        # A hash collision can make insertion points non-monotonic, but the order must stay a permutation.
        targets = np.maximum.accumulate(low) + right_slots - np.repeat(mids, lengths)
        occupied = np.zeros(len(order), bool)
        occupied[targets] = True
        slots = expand_spans(mids - width, lengths + width)
        order[slots[~occupied[slots]]] = order[
            expand_spans(mids - width, np.full_like(mids, width))
        ]
        order[targets] = right_suffixes

    def _agree(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return self._hashes.of(left, left + lengths) == self._hashes.of(
            right, right + lengths
        )


def mark_duplicate_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray,
    buckets: np.ndarray,
    bases: Iterable[int] | None = None,
) -> np.ndarray:
    """Flag suffixes that duplicate an earlier entry in the same bucket, compared up to their depth.

    All suffixes in a bucket must have the same positive depth. The hash ``bases`` must be odd and
    are tried in order. The result is exact regardless of which base is used.
    """
    candidates = np.argsort(buckets, kind="stable")
    sizes = np.diff(run_offsets(buckets[candidates]))
    candidates = candidates[np.repeat(sizes > 1, sizes)]
    is_duplicate = np.zeros(len(starts), bool)
    if not len(candidates):
        return is_duplicate
    same_bucket = buckets[candidates[1:]] == buckets[candidates[:-1]]
    for base in bases or count(HASH_BASE, 2):
        suffixes = Suffixes(data, starts[candidates], depths[candidates], base)
        sorted_indices = candidates[
            suffixes.mergesort(run_offsets(buckets[candidates]))
        ]
        byte_diffs = _first_differences(
            data, starts[sorted_indices], depths[sorted_indices]
        )
        if (byte_diffs[same_bucket] >= 0).all():
            equals_previous = same_bucket & (byte_diffs == 0)
            if (np.diff(sorted_indices)[equals_previous] > 0).all():
                is_duplicate[sorted_indices[1:][equals_previous]] = True
                return is_duplicate
    raise ValueError("every base led to a hash collision")


def _first_differences(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return each suffix's byte minus its predecessor's at the first mismatch, or 0 if they are equal."""
    width = int(depths.max())
    suffix_bytes = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    first_mismatch = (suffix_bytes[1:] != suffix_bytes[:-1]).argmax(axis=1)
    pairs = np.arange(len(first_mismatch))
    byte_diffs = (
        suffix_bytes[pairs + 1, first_mismatch].astype(np.int16)
        - suffix_bytes[pairs, first_mismatch]
    )
    return np.where(first_mismatch < depths[1:], byte_diffs, 0)
