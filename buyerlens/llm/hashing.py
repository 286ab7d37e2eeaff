"""Vectorized 64-bit hashes of byte spans, words and word sequences."""

from typing import NamedTuple

import numpy as np

from buyerlens.llm.batches import bounded_slices, lengths_to_offsets, expand_spans

# Any odd number has an inverse modulo 2**64; this one is 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


class PrefixHashes:
    """Polynomial hashes of all prefixes of a sequence, giving any span's hash in constant time.

    A span's hash depends only on its content and ``base`` (which must be odd), not on its position.
    """

    def __init__(self, values: np.ndarray, base: int = HASH_BASE) -> None:
        powers = np.full(len(values) + 1, base, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * powers[1:], out=self._sums[1:])
        self._back_to_start = powers[::-1] * np.uint64(
            pow(base, -len(values) - 1, 1 << 64)
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._back_to_start[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of size ``length``, ordered by start offset."""
        return self.of(slice(None, -length), slice(length, None))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a well-mixed hash of each span. Spans must be sorted and non-overlapping."""
    hashes = np.empty(len(starts), np.uint64)
    for chunk in bounded_slices(np.append(starts, len(data))):
        chunk_start = starts[chunk][0]
        chunk_end = ends[chunk][-1]
        hashes[chunk] = PrefixHashes(data[chunk_start:chunk_end]).of(
            starts[chunk] - chunk_start, ends[chunk] - chunk_start
        )
    return mix64(hashes)


class Fields(NamedTuple):
    """Words or lines of a batch of texts. The fields of text i are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_fields(
    data: np.ndarray, offsets: np.ndarray, separator_mask: np.ndarray
) -> Fields:
    """Split each text on the bytes marked in ``separator_mask``, dropping empty fields."""
    can_start = np.append(True, separator_mask)
    can_end = np.append(separator_mask, True)
    can_start[offsets] = can_end[offsets] = True
    starts = np.flatnonzero(can_start[:-1] & ~separator_mask)
    ends = np.flatnonzero(can_end[1:] & ~separator_mask) + 1
    return Fields(
        starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
    )


def split_words(data: np.ndarray, offsets: np.ndarray) -> Fields:
    """Split each text on ASCII whitespace."""
    is_control_whitespace = (data >= ord("\t")) & (data <= ord("\r"))
    return split_fields(data, offsets, is_control_whitespace | (data == ord(" ")))


def shingle_hashes(words: Fields, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of all ``size``-word shingles. A shorter text yields one shingle."""
    counts = np.maximum(np.diff(words.offsets) - size + 1, 1)
    starts = expand_spans(words.offsets[:-1], counts)
    ends = np.minimum(starts + size, np.repeat(words.offsets[1:], counts))
    return mix64(PrefixHashes(words.hashes).of(starts, ends)), lengths_to_offsets(
        counts
    )
