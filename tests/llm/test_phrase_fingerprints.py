"""Tests for Lempel-Ziv phrase signatures."""

import pytest

from buyerlens.llm.phrase_fingerprints import (
    lempel_ziv_phrases,
    signature_similarity,
    phrase_signature,
    signature_to_hex,
)
from tests.llm.corpus import make_documents, generate_prose


def compute_similarities(spark, pairs, n_bins=128) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "mine string, theirs string")
    signatures_df = pairs_df.select(
        *[phrase_signature(name, n_bins).alias(name) for name in pairs_df.columns]
    )
    return [
        value
        for (value,) in signatures_df.select(
            signature_similarity("mine", "theirs")
        ).collect()
    ]


def test_each_phrase_is_the_shortest_unseen_prefix():
    assert lempel_ziv_phrases("aababcabé🙂a") == ["a", "ab", "abc", "abé", "🙂"]


def test_signature_similarity_estimates_phrase_set_jaccard(spark):
    text = generate_prose(0, 3000)
    other_text = generate_prose(1, 3000)
    pairs = [
        (text, text[:offset] + other_text[offset:])
        for offset in range(0, len(text), 3000)
    ]
    pairs += [("abc", "abd"), ("abc", "xyz")]
    for pair, estimate in zip(pairs, compute_similarities(spark, pairs, n_bins=1024)):
        left, right = (set(lempel_ziv_phrases(doc)) for doc in pair)
        assert estimate == pytest.approx(
            len(left & right) / len(left | right), abs=0.06
        )


def test_null_and_empty_text_match_only_each_other(spark):
    assert compute_similarities(
        spark, [(None, ""), (None, None), ("", "a"), ("a", "a")]
    ) == [1, 1, 0, 1]


def test_fingerprints_are_deterministic_and_do_not_truncate_long_texts(spark):
    long_text = generate_prose(0, 100_000)
    texts = [
        "",
        "one",
        None,
        "one",
        long_text,
        long_text + generate_prose(1, 20_000),
        long_text,
    ]
    signatures_df = make_documents(spark, texts).select(
        "doc_id", phrase_signature().alias("signature")
    )
    fingerprints = [
        row[0]
        for row in signatures_df.orderBy("doc_id")
        .select(signature_to_hex("signature"))
        .collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        1,
        0,
        1,
        4,
        5,
        4,
    ]
    assert fingerprints[0] == "0" * 512 and {
        len(fingerprint) for fingerprint in fingerprints
    } == {512}


def test_empty_input_returns_no_rows(spark):
    assert make_documents(spark, []).select(phrase_signature()).collect() == []
