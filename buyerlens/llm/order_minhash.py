"""Order MinHash text sketches and exact verification of the resulting candidate pairs.

A text is a sequence of word shingles, each labelled with its occurrence index so that repeats
count. Each band of the sketch samples the shingles with the smallest hashes and keeps them in text
order. Two texts collide on a band only if they share those shingles in the same order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyerlens.llm.alignment import within_edit_distance
from buyerlens.llm.batches import (
    byte_view,
    list_array,
    offsets_to_parent_indices,
    run_offsets,
)
from buyerlens.llm.hashing import Fields, mix64, shingle_hashes, split_words

_POSITION_MASK = np.uint64((1 << 32) - 1)

# Number of shingles per dense matrix when counting overlaps.
_MATRIX_COLUMNS = 1024

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate matching criteria and detection using Order MinHash.

    Texts are lowercased and split on ASCII whitespace. Two texts match if both the Jaccard
    similarity of their labelled shingles and their word-level edit similarity reach ``threshold``.
    Unless passages were reordered, such a pair collides on a band with probability of about
    ``threshold ** n_samples`` or more. With the defaults, the false negative rate is 1 in 300,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 24
    n_samples: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.n_samples) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"counts must be positive and the threshold in (0, 1]: {self}"
            )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a sketch for each text, with one hash of the ordered sample per band."""
        shingles, offsets = self._labelled_shingles(_tokenize(texts))
        positions = np.arange(len(shingles), dtype=np.uint64)
        salts = mix64(
            self.seed * self.n_bands + np.arange(1, self.n_bands + 1)
        ) | np.uint64(1)
        bands = np.tile(salts, (len(texts), 1))
        for band, salt in zip(bands.T, salts):
            ranks = (shingles * salt) & ~_POSITION_MASK | positions
            sampled = []
            for _ in range(self.n_samples):
                sampled.append(
                    np.minimum.reduceat(ranks, offsets[:-1]) & _POSITION_MASK
                )
                ranks[sampled[-1]] |= ~_POSITION_MASK
            for sample_positions in np.sort(sampled, axis=0):
                band[:] = mix64(band + shingles[sample_positions])
        return list_array(
            bands.ravel().view(np.int64), np.arange(len(texts) + 1) * self.n_bands
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return each text's labelled shingle hashes, which are unique within that text."""
        shingles, offsets = self._labelled_shingles(_tokenize(texts))
        return list_array(shingles.view(np.int64), offsets)

    def links(
        self,
        texts: pa.Array,
        cluster_ids: np.ndarray,
        probes: np.ndarray,
        targets: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the matches between ``probes`` and ``targets``.

        Both hold indices into ``texts``. Pairs already connected, by equal ``cluster_ids`` or by
        earlier edges, are skipped, so there are fewer edges than texts.
        """
        words = _tokenize(texts)
        cluster_ids = cluster_ids.copy()
        shingles, offsets = self._labelled_shingles(words)
        sizes = np.diff(offsets)
        for probe, overlaps in zip(
            probes, _count_shared_shingles(shingles, offsets, probes, targets)
        ):
            jaccard = overlaps / (sizes[probe] + sizes[targets] - overlaps)
            similar_indices = np.flatnonzero(
                jaccard >= self.threshold - _ROUNDING_TOLERANCE
            )
            candidates = targets[
                similar_indices[np.argsort(-jaccard[similar_indices], kind="stable")]
            ]
            while len(
                candidates := candidates[cluster_ids[candidates] != cluster_ids[probe]]
            ):
                target, candidates = candidates[0], candidates[1:]
                if self._align(words, probe, target):
                    cluster_ids[cluster_ids == cluster_ids[target]] = cluster_ids[probe]
                    yield probe, target

    def _align(self, words: Fields, *pair: int) -> bool:
        first, second = (
            words.hashes[words.offsets[idx] : words.offsets[idx + 1]] for idx in pair
        )
        max_edits = math.floor(
            (1 - self.threshold + _ROUNDING_TOLERANCE) * max(len(first), len(second))
        )
        return within_edit_distance(first, second, max_edits)

    def _labelled_shingles(self, words: Fields) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = shingle_hashes(words, self.shingle_words)
        per_text_keys = shingles + offsets_to_parent_indices(offsets).astype(np.uint64)
        order = np.argsort(per_text_keys, kind="stable")
        runs = run_offsets(per_text_keys[order])
        occurrences = np.empty(len(order), np.uint64)
        occurrences[order] = np.arange(len(order)) - np.repeat(runs[:-1], np.diff(runs))
        return mix64(shingles + occurrences), offsets


def _tokenize(texts: pa.Array) -> Fields:
    return split_words(*byte_view(pc.utf8_lower(texts)))


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, probes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with every other target, using binary matrix products."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    doc_indices = offsets_to_parent_indices(offsets)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlaps = np.zeros((len(probes), len(targets)), np.int32)
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(doc_freqs) - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(offsets) - 1, width), np.float32)
        incidence[doc_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[probes] @ incidence[targets].T).astype(np.int32)
    return overlaps
