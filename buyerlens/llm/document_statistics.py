"""Vectorized character, word, line and repetition statistics for batches of documents."""

import string

import numpy as np
import pyarrow as pa

from buyerlens.llm.batches import (
    byte_view,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from buyerlens.llm.hashing import Fields, shingle_hashes, split_fields, split_words

BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "vowel": b"aeiouAEIOU",
    "digit": string.digits.encode(),
    "space": b" \t",
    "full_stop": b".",
    "comma": b",",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on are as with be this by at from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les un une du en est que qui dans pour pas sur au avec
    el y los del se las por con no una su para al
"""

STATISTIC_NAMES = (
    "n_bytes",
    "byte_entropy",
    "n_distinct_bytes",
    "top_byte_share",
    *(f"{name}_share" for name in BYTE_CLASSES),
    "n_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "stop_word_share",
    "letter_start_share",
    "letter_end_share",
    "lower_after_stop_share",
    "upper_within_sentence_share",
    "doubled_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_2_gram_share",
    "top_2_gram_share",
    "repeated_5_gram_share",
    "top_5_gram_share",
    "n_lines",
    "mean_line_length",
    "short_line_share",
    "finished_line_share",
    "repeated_line_share",
    "top_line_share",
)

_DOC_INDEX_SHIFT = np.uint64(40)


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text, with columns in ``STATISTIC_NAMES`` order. Ratios of 0/0 are 0."""
    data, offsets = byte_view(texts)
    columns = _compute_byte_statistics(data, offsets)
    columns |= _compute_word_statistics(data, split_words(data, offsets))
    columns |= _compute_line_statistics(
        data, split_fields(data, offsets, data == ord("\n"))
    )
    return np.column_stack([columns[name] for name in STATISTIC_NAMES]).astype(
        np.float32
    )


def _compute_byte_statistics(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    shares = counts / sizes[:, None]
    class_counts = {
        name: counts[:, list(class_bytes)].sum(axis=1)
        for name, class_bytes in BYTE_CLASSES.items()
    }
    return {f"{name}_share": count / sizes for name, count in class_counts.items()} | {
        "n_bytes": np.diff(offsets),
        "byte_entropy": -(shares * np.log2(np.where(counts, shares, 1))).sum(axis=1),
        "n_distinct_bytes": np.count_nonzero(counts, axis=1),
        "top_byte_share": shares.max(axis=1),
    }


def _compute_word_statistics(data: np.ndarray, words: Fields) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    first_bytes = data[words.starts]
    last_bytes = data[words.ends - 1]
    starts_upper = _byte_mask(first_bytes, string.ascii_uppercase)
    starts_lower = _byte_mask(first_bytes, string.ascii_lowercase)
    is_doc_start = np.diff(offsets_to_parent_indices(words.offsets), prepend=-1) > 0
    is_sentence_start = is_doc_start | np.roll(_byte_mask(last_bytes, ".!?"), 1)
    stop_word_hashes = np.sort(split_words(*byte_view(pa.array([STOP_WORDS]))).hashes)
    nearest_stop_word = stop_word_hashes[
        np.searchsorted(stop_word_hashes[:-1], words.hashes)
    ]
    word_features = {
        "mean_word_length": lengths,
        "short_word_share": lengths <= 3,
        "long_word_share": lengths >= 16,
        "stop_word_share": words.hashes == nearest_stop_word,
        "letter_start_share": starts_upper | starts_lower | (first_bytes >= 128),
        "letter_end_share": _byte_mask(last_bytes, string.ascii_letters)
        | (last_bytes >= 128),
        "lower_after_stop_share": starts_lower & is_sentence_start,
        "upper_within_sentence_share": starts_upper & ~is_sentence_start,
        "doubled_word_share": (words.hashes == np.roll(words.hashes, 1))
        & ~is_doc_start,
    }
    stats = {
        name: _segment_mean(values, words.offsets)
        for name, values in word_features.items()
    }
    variance = _segment_mean(lengths**2, words.offsets) - stats["mean_word_length"] ** 2
    stats |= {
        "n_words": np.diff(words.offsets),
        "word_length_spread": np.sqrt(variance.clip(0)),
    }
    stats |= _compute_repetition_statistics("word", words.hashes, words.offsets)
    for size in (2, 5):
        stats |= _compute_repetition_statistics(
            f"{size}_gram", *shingle_hashes(words, size)
        )
    return stats


def _compute_line_statistics(data: np.ndarray, lines: Fields) -> dict[str, np.ndarray]:
    lengths = lines.ends - lines.starts
    return _compute_repetition_statistics("line", lines.hashes, lines.offsets) | {
        "n_lines": np.diff(lines.offsets),
        "mean_line_length": _segment_mean(lengths, lines.offsets),
        "short_line_share": _segment_mean(lengths <= 30, lines.offsets),
        "finished_line_share": _segment_mean(
            _byte_mask(data[lines.ends - 1], '.!?"'), lines.offsets
        ),
    }


def _compute_repetition_statistics(
    unit: str, hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each text's share of units that repeat an earlier one, and of its most frequent unit."""
    doc_indices = offsets_to_parent_indices(offsets)
    sizes = np.diff(offsets)
    keys = doc_indices.astype(np.uint64) << _DOC_INDEX_SHIFT | hashes >> (
        np.uint64(64) - _DOC_INDEX_SHIFT
    )
    runs = run_offsets(np.sort(keys))
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_counts, doc_indices[runs[:-1]], np.diff(runs))
    duplicate_counts = sizes - np.diff(np.searchsorted(runs, offsets))
    sizes = np.maximum(sizes, 1)
    return {
        f"repeated_{unit}_share": duplicate_counts / sizes,
        f"top_{unit}_share": max_counts / sizes,
    }


def _segment_mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)[offsets]
    return np.diff(prefix_sums) / np.maximum(np.diff(offsets), 1)


def _byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    lookup = np.zeros(256, bool)
    lookup[list(characters.encode())] = True
    return lookup[data]
