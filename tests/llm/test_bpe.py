"""Test byte-pair encoding against a reference implementation and the ``tokenizers`` library."""

import json
import os
import sys
from hashlib import sha256
from itertools import batched, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buyerlens.llm import bpe
from buyerlens.llm.bpe_trie import ALPHABET_SIZE, WORD_END, MergeRules, build_trie
from buyerlens.llm.jobs import token_report
from buyerlens.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.corpus import index_by_id, make_documents, generate_prose
from tests.support import column, query, to_records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's we'LL 12.5% x²",
    "ΟΔΟΣ İstanbul STRAẞE",
    "é ́a\xa0b c",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "日本語 🙂🙂",
    "a\0b\x1c\x85\x7fc",
    "a" * 50_001,
    "!" * 999 + "?",
    generate_prose(0, 100_000),
    "  two  spaces \n\n é\xa0 \u2003 x <|endoftext|>  ",
    "'s 's\n's\t'S",
]

LOSSLESS_FILE = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[DEFAULT_FILE, LOSSLESS_FILE])
def tokenizer(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def vocabulary(tokenizer):
    return Vocabulary.load(tokenizer)


@pytest.fixture(scope="module")
def rules(vocabulary):
    return MergeRules(vocabulary.merges, word_ends=not vocabulary.lossless)


@pytest.fixture(scope="module")
def merged(vocabulary):
    return {pair: token for token, pair in enumerate(vocabulary.merges, ALPHABET_SIZE)}


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.TextEncoder(vocabulary)


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


def reference_bpe_encode(word: bytes, merges: dict, lossless: bool) -> list[int]:
    tokens = list(word) if lossless else [*word[:-1], word[-1] + WORD_END]
    while candidates := [
        (merges[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in merges
    ]:
        token, i = min(candidates)
        tokens[i : i + 2] = [token]
    return tokens


def test_trie_shares_nodes_for_common_prefixes():
    t, e, a, n = b"tean"
    subtree = {a: b"teapot", n: b"ten", -1: b"te"}
    assert build_trie([b"teapot", b"te", b"ten", b"at"]) == {t: {e: subtree}, a: b"at"}


@settings(deadline=None)
@given(st.sets(st.text("aehnt.", min_size=1, max_size=40).map(str.encode), max_size=30))
def test_trie_encoding_matches_reference_bpe(vocabulary, rules, merged, words):
    words |= {word[: len(word) // 2 + 1] for word in words}
    expected = {
        word: reference_bpe_encode(word, merged, vocabulary.lossless) for word in words
    }
    assert dict(rules.encode_words(words)) == expected


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n\t\xa0'sé1."), min_size=1))
def test_encode_matches_library_on_arbitrary_text(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert pa.chunked_array(encoder.encode([pa.array(texts)])).to_pylist() == expected


def test_encode_matches_library_across_unicode_planes(encoder, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 101),
    ]
    texts = [
        " ".join(f"a{chr(cp)}'s" for cp in chunk) for chunk in batched(code_points, 100)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert pa.chunked_array(encoder.encode([pa.array(texts)])).to_pylist() == expected


def test_round_trip_matches_library_on_edge_cases(spark, vocabulary, library):
    docs = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    )
    encoded = bpe.encode(docs, vocabulary, keep=["doc_id", "text"])
    rows = to_records(bpe.decode(encoded, vocabulary, keep=["text", "token_ids"]))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_lossless_vocabulary_round_trips_text(spark):
    vocabulary = Vocabulary.load(tokenizer_path(LOSSLESS_FILE))
    encoded = bpe.encode(
        make_documents(spark, EDGE_CASE_TEXTS), vocabulary, with_decoded=True
    )
    decoded = column(
        to_records(encoded.select("doc_id", "decoded").orderBy("doc_id")), "decoded"
    )
    assert decoded == [text or "" for text in EDGE_CASE_TEXTS]


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 51_000)))
def test_decode_matches_library_on_arbitrary_ids(vocabulary, library, ids):
    decoded = bpe.decode_tokens(pa.array([ids], pa.list_(pa.int32())), vocabulary)
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(0, [518, None, -1, 10**6, 49407]), (1, None)]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = bpe.decode(encoded, Vocabulary.load())
    assert column(to_records(decoded.orderBy("doc_id")), "decoded") == [
        "the</w> <|endoftext|>",
        "",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"model": {"type": "Unigram"}},
        {"added_tokens": [{"id": 0, "content": "<mask>", "lstrip": True}]},
    ],
)
def test_rejects_unsupported_tokenizer_config(tokenizer, tmp_path, change):
    config_path = tmp_path / "altered.json"
    config_path.write_text(
        json.dumps(json.loads(Path(tokenizer).read_bytes()) | change)
    )
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(str(config_path))


def test_token_report_matches_library_on_sample_documents(
    spark, medium_dir, tokenizer, library
):
    report = index_by_id(token_report(spark, medium_dir, tokenizer))
    for doc in query(medium_dir, "SELECT doc_id, text FROM documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = [sha256(text.encode()).hexdigest() for text in hash_inputs]
        assert list(report.pop(doc["doc_id"]).values())[1:] == [len(ids), *digests]
    assert not report
