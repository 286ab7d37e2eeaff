"""MinHash signatures over Lempel-Ziv phrases for compression-based text similarity.

A Lempel-Ziv parse splits a text into phrases, each the shortest not yet in its dictionary. Phrase
hashes are assigned to bins, and each bin keeps its minimum (one-permutation hashing). The fraction
of matching bins between two signatures estimates the Jaccard similarity of their dictionaries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from buyerlens.llm.batches import (
    list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from buyerlens.llm.hashing import span_hashes

# Each bin's minimum hash is mapped to a value from 1 to this limit; 0 marks an empty bin.
_MAX_SIGNATURE_VALUE = (1 << 15) - 1


def phrase_signature(text: Column | str = "text", n_bins: int = 128) -> Column:
    """Compute the MinHash signature of the full text as an array of ``n_bins`` smallints.

    The signature depends only on the text, so identical texts have identical signatures regardless
    of other columns. Null or empty text produces all zeros.
    """
    return map_texts(
        lambda texts: phrase_signatures(texts, n_bins), "array<smallint>", text
    )


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching bins, ignoring bins empty in both; 1 if both texts are empty."""
    bin_matches = zip_with(
        signature,
        other,
        lambda left, right: when(left.bitwiseOR(right) != 0, left == right),
    )
    n_matches = size(F.filter(bin_matches, lambda is_match: is_match))
    return coalesce(try_divide(n_matches, size(array_compact(bin_matches))), lit(1.0))


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with four digits per bin."""
    return lower(array_join(transform(signature, lambda x: lpad(F.hex(x), 4, "0")), ""))


def lempel_ziv_phrases(text: str) -> list[str]:
    """Return the LZ78 dictionary phrases in text order, omitting a trailing duplicate phrase."""
    phrases, phrase = {}, ""
    for char in text:
        phrase += char
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""
    return list(phrases)


def phrase_signatures(texts: pa.Array, n_bins: int) -> pa.Array:
    dictionaries = [lempel_ziv_phrases(text) for text in texts.to_pylist()]
    lengths = np.concatenate(
        [np.fromiter(map(len, phrases), np.int64) for phrases in dictionaries]
    )
    code_points = np.frombuffer(
        "".join(map("".join, dictionaries)).encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(lengths)
    hashes = span_hashes(code_points, offsets[:-1], offsets[1:])

    doc_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(phrases) for phrases in dictionaries])
    )
    hash_values, bins = np.divmod(hashes >> np.uint64(1), np.uint64(n_bins))
    empty_sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(texts) * n_bins, empty_sentinel, np.uint64)
    np.minimum.at(min_hashes, doc_indices * n_bins + bins.view(np.int64), hash_values)
    signatures = np.where(
        min_hashes == empty_sentinel,
        0,
        min_hashes % np.uint64(_MAX_SIGNATURE_VALUE) + 1,
    )
    return list_array(signatures.astype(np.int16), np.arange(len(texts) + 1) * n_bins)
