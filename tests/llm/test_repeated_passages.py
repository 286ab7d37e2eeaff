"""Tests for suffix sorting and the repeated passage removal built on it."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerlens.llm.hashing import HASH_BASE
from buyerlens.llm.jobs import repeated_passage_report
from buyerlens.llm.repeated_passages import remove_repeated_passages
from buyerlens.llm.suffix_sort import Suffixes, mark_duplicate_suffixes
from tests.llm.corpus import index_by_id, make_documents, replace_words, generate_prose
from tests.support import column, query, to_records

small_alphabet_bytes = st.text("ab\0", min_size=12, max_size=150).map(str.encode)


def brute_force(texts: list[str | None], window: int) -> list[dict]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            dict(start=match.start(), end=match.end())
            for match in re.finditer(b"\1+", removed_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            dict(
                doc_id=len(results),
                n_bytes=len(data),
                removed=spans,
                kept=retained_bytes,
            )
        )
    return results


def assert_matches_brute_force(spark, texts, window, **options):
    rows = index_by_id(
        remove_repeated_passages(make_documents(spark, texts), window, **options)
    )
    assert [rows[doc_id] for doc_id in range(len(texts))] == brute_force(texts, window)


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 12))
def test_suffix_mergesort_is_stable(data, depth):
    starts = np.arange(len(data) - depth + 1)
    suffixes = Suffixes(
        np.frombuffer(data, np.uint8), starts, np.full_like(starts, depth), HASH_BASE
    )
    boundary = len(starts) // 3
    order = suffixes.mergesort(np.array([0, boundary, len(starts)])).tolist()
    assert order == sorted(
        starts, key=lambda start: (start >= boundary, data[start : start + depth])
    )


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 12))
def test_hash_collisions_do_not_affect_result(data, depth):
    """Hash base 1 forces a collision between any two anagrams."""
    starts = np.arange(len(data) - depth + 1)
    args = (
        np.frombuffer(data, np.uint8),
        starts,
        np.full_like(starts, depth),
        0 * starts,
    )
    expected = [data.find(data[start : start + depth]) < start for start in starts]
    assert mark_duplicate_suffixes(*args, bases=[1, HASH_BASE]).tolist() == expected


def test_raises_on_unresolved_hash_collision():
    data = np.frombuffer(b"baabba", np.uint8)
    starts = np.array([0, 2, 4])
    with pytest.raises(ValueError, match="collision"):
        mark_duplicate_suffixes(
            data, starts, np.full(3, 2), np.zeros(3, int), bases=[1]
        )


@pytest.mark.parametrize("crowd", [2, 8192])
def test_matches_brute_force_for_shared_passages_duplicates_and_edge_cases(
    spark, crowd
):
    passage = generate_prose(0, 60)
    base = generate_prose(1, 300)
    texts = [None, "", *["x" * 99, "y" * 100] * 2, "z" * 101, "é" * 400, "ab" * 90_000]
    texts += [
        f"{generate_prose(seed, 20)} {passage} {generate_prose(-seed, 5)}"
        for seed in range(2, 40)
    ]
    texts += [
        base,
        base,
        *(replace_words(base, {seed, 3 * seed}) for seed in range(1, 90, 7)),
    ]
    texts += [passage[:70], passage[70:140], generate_prose(99, 40_000) + passage]
    assert_matches_brute_force(spark, texts, 100, crowd=crowd, shard_bytes=20_000)


@pytest.mark.parametrize("window", [2, 9, 16])
def test_matches_brute_force_for_binary_alphabet_in_small_arrow_batches(
    spark, settings, window
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, window, crowd=40)


def test_keeps_text_in_one_duplicate_row_and_orders_null_ids_last(spark):
    text = generate_prose(0, 40)
    rows = to_records(
        remove_repeated_passages(
            make_documents(spark, [(None, text), (7, text), (7, text)])
        )
    )
    assert len(rows) == 3 and [row["doc_id"] for row in rows if row["kept"]] == [7]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0


def test_report_matches_brute_force_on_sample_data(spark, medium_dir):
    texts = column(
        query(medium_dir, "SELECT text FROM documents ORDER BY doc_id"), "text"
    )
    report = to_records(repeated_passage_report(spark, medium_dir).orderBy("doc_id"))
    for row, expected in zip(report, brute_force(texts, 100), strict=True):
        assert row["n_bytes"] - row["n_removed"] == len(expected["kept"])
        assert row["n_spans"] == len(expected["removed"])
        assert row["kept_sha256"] == sha256(expected["kept"]).hexdigest()
