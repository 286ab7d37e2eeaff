"""Alignment of integer sequences, such as word hashes or line ids."""

import numpy as np

# Maximum number of cells compared per step when extending diagonals.
_MAX_CELLS = 1 << 20


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Uses banded alignment, tracking the furthest position on each diagonal for each edit count.
    Every edit widens the band by one diagonal on either side. Similar sequences exit early.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return False
    if not len(left) or not len(right):
        return True
    furthest = np.zeros(1, np.int64)
    for edits in range(max_edits + 1):
        diagonals = np.arange(-edits, edits + 1)
        limits = np.minimum(len(left), len(right) - diagonals)
        furthest = _extend_diagonals(
            left, right, diagonals, np.minimum(furthest, limits), limits
        )
        if abs(target_diagonal) <= edits and furthest[edits + target_diagonal] == len(
            left
        ):
            return True
        next_furthest = np.concatenate([furthest + 1, [0, 0]])
        np.maximum(next_furthest[1:-1], furthest + 1, out=next_furthest[1:-1])
        np.maximum(next_furthest[2:], furthest, out=next_furthest[2:])
        furthest = next_furthest
    return False


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left_inner = left[prefix_len : len(left) - suffix_len]
    right_inner = right[prefix_len : len(right) - suffix_len]
    if len(left_inner) < 2 or not right_inner:
        indices = [0] if left_inner and left_inner[0] in right_inner else []
    else:
        mid = len(left_inner) // 2
        forward_lengths = _lcs_lengths(left_inner[:mid], right_inner)
        backward_lengths = _lcs_lengths(left_inner[mid:][::-1], right_inner[::-1])
        split = int((forward_lengths + backward_lengths[::-1]).argmax())
        indices = longest_common_subsequence(left_inner[:mid], right_inner[:split])
        indices += [
            mid + i
            for i in longest_common_subsequence(left_inner[mid:], right_inner[split:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + i for i in indices),
        *range(len(left) - suffix_len, len(left)),
    ]


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    diagonals: np.ndarray,
    furthest: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Extend each diagonal while elements match, increasing the lookahead at every step."""
    active = np.flatnonzero(furthest < limits)
    stride = 4
    while len(active):
        indices = furthest[active, None] + np.arange(stride)
        right_values = right.take(indices + diagonals[active, None], mode="clip")
        matches = (left.take(indices, mode="clip") == right_values) & (
            indices < limits[active, None]
        )
        all_match = matches.all(axis=1)
        furthest[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
        stride = min(32 * stride, _MAX_CELLS // (len(active) + 1) + 1)
    return furthest


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1])
    return next(mismatches, min(len(left), len(right)))


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    items = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (items == item))
        )
    return lengths
