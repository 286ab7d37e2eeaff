"""Byte-pair encoding (BPE) and decoding of whole documents.

Tokens never extend from a word into the following whitespace, so each batch of documents is split
there and deduplicated, first by chunk and then by word. Only distinct words are encoded with the
trie (see ``bpe_trie``), and Arrow copies their tokens to every occurrence. No shuffle is needed.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from buyerlens.functions.values import quoted
from buyerlens.llm.batches import (
    binary_array,
    bounded_slices,
    byte_view,
    group_batches,
    limit_arrow_batches,
    list_array,
    lengths_to_offsets,
    text_or_empty,
    iter_text_slices,
)
from buyerlens.llm.bpe_trie import MergeRules
from buyerlens.llm.vocabulary import SPECIAL_TOKEN_MARKER, Vocabulary, PreTokenizer

# Words are deduplicated across this many bytes of documents, regardless of Spark's batch size.
_GROUP_BYTES = 20 << 20

_SLICE_TOKENS = 1 << 18
_TRIE_BYTES = 1 << 14

_TOKEN_IDS = StructField("token_ids", ArrayType(IntegerType()))
_DECODED = StructField("decoded", StringType())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize the full text of each row, returning the ``keep`` columns and ``token_ids``.

    The ids match those of the ``tokenizers`` library without added special tokens. A special token
    that appears literally in the text maps to its id. Null or empty text produces no tokens, and
    whitespace-only text produces tokens only with a lossless vocabulary. Duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.

    ``with_decoded`` also adds the output of ``decode``, without a second Python worker per task.
    """
    limit_arrow_batches(docs.sparkSession)
    # Safe to broadcast: the vocabulary's size depends on its file, not on the corpus.
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = _build_output_schema(docs, keep, _TOKEN_IDS, *[_DECODED] * with_decoded)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for group in group_batches(_slice_batches_by_text_size(batches), _GROUP_BYTES):
            encoder = encoder or TextEncoder(broadcast_vocab.value)
            for ids, batch in zip(
                encoder.encode(batch.columns[-1] for batch in group), group
            ):
                decoded = (
                    [decode_tokens(ids, broadcast_vocab.value)] if with_decoded else []
                )
                yield pa.record_batch(
                    [*batch.columns[:-1], ids, *decoded], schema.names
                )

    return docs.select(*map(quoted, keep), text_or_empty()).mapInArrow(
        encode_batches, schema
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the ``token_ids`` of each row, returning the ``keep`` columns and ``decoded`` text.

    As in the ``tokenizers`` library, a lossless vocabulary restores the original text, with U+FFFD
    for invalid UTF-8. Other vocabularies join the token strings from their file with spaces.
    Special tokens are included, null and unknown ids are skipped, and a null list counts as empty.
    """
    limit_arrow_batches(encoded_df.sparkSession)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    schema = _build_output_schema(encoded_df, keep, _DECODED)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(_list_offsets(batch.columns[-1]), _SLICE_TOKENS):
                *passthrough, ids = batch[part].columns
                yield pa.record_batch(
                    [*passthrough, decode_tokens(ids, broadcast_vocab.value)],
                    schema.names,
                )

    ids = coalesce("token_ids", F.array())
    return encoded_df.select(*map(quoted, keep), ids).mapInArrow(decode_batches, schema)


class TextEncoder:
    """Batch BPE encoder that processes each distinct chunk and word only once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        special_ids = vocabulary.special_ids
        lossless = vocabulary.lossless
        self._rules = MergeRules(vocabulary.merges, word_ends=not lossless)
        self._splitter = PreTokenizer(special_ids, lossless)
        self._chunks = (
            _split_before_whitespace if lossless else pc.ascii_split_whitespace
        )
        self._ids = np.array([*ids, *special_ids.values()], np.int32)
        marked_tokens = [
            (SPECIAL_TOKEN_MARKER + token).encode() for token in special_ids
        ]
        self._specials = {
            word: [index] for index, word in enumerate(marked_tokens, len(ids))
        }

    def encode(self, slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield an array of token id lists for each slice of texts."""
        return _encode_deduplicated(map(self._chunks, slices), self._encode_chunks)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        if not len(chunks):
            return pa.array([], pa.list_(pa.int32()))
        words = (
            pa.array(map(self._splitter.split, part.to_pylist()), pa.list_(pa.binary()))
            for part in iter_text_slices(chunks, _TRIE_BYTES)
        )
        return pa.concat_arrays(list(_encode_deduplicated(words, self._encode_words)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words with one trie per slice, sorting first to keep shared prefixes together."""
        order = pc.sort_indices(words).to_numpy()
        tokens = array("i")
        lengths = array("i")
        for part in iter_text_slices(words.take(order), _TRIE_BYTES):
            part_words = part.to_pylist()
            tokens_by_word = dict(self._rules.encode_words(part_words)) | self._specials
            for word in part_words:
                tokens.fromlist(tokens_by_word[word])
                lengths.append(len(tokens_by_word[word]))
        return list_array(
            self._ids[np.asarray(tokens)], lengths_to_offsets(lengths)
        ).take(order.argsort())


def decode_tokens(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to a string, skipping null and unknown ids."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    id_to_token = vocabulary.spellings
    tokens = id_to_token.take(pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_token))))
    offsets = _list_offsets(token_ids)
    if tokens.null_count:
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    token_lists = list_array(tokens.drop_null(), offsets)
    if not vocabulary.lossless:
        return pc.binary_join(token_lists, " ")
    texts = pc.binary_join(token_lists, b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[part] for part in bounded_slices(byte_view(batch.columns[-1])[1])
        )


def _split_before_whitespace(texts: pa.Array) -> pa.Array:
    """Split each text before every space or newline that follows a visible ASCII character."""
    data, offsets = byte_view(texts)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_space[1:]
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return list_array(
        binary_array(data, chunk_offsets).view(pa.string()),
        np.searchsorted(chunk_offsets, offsets),
    )


def _encode_deduplicated(
    parts: Iterable[pa.Array], encode_fn: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    """Encode each distinct item once, then yield the concatenated tokens of each list, per part."""
    dict_encoded = (
        (part.flatten().dictionary_encode(), _list_offsets(part)) for part in parts
    )
    items, offsets = zip(*dict_encoded)
    items = pa.chunked_array(items).unify_dictionaries().chunks
    pa.default_memory_pool().release_unused()
    encoded = encode_fn(items[0].dictionary)
    for part_items, part_offsets in zip(items, offsets):
        tokens = encoded.take(part_items.indices)
        yield list_array(tokens.values, tokens.offsets.to_numpy()[part_offsets])


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().to_numpy())


def _build_output_schema(
    df: DataFrame, keep: Sequence[str], *extra_fields: StructField
) -> StructType:
    return StructType([*(df.schema[name] for name in keep), *extra_fields])
