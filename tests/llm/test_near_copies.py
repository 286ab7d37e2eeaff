"""Tests for near-duplicate clustering: Order MinHash, banded alignment and connected components."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerlens.llm.alignment import within_edit_distance
from buyerlens.llm.components import connected_components
from buyerlens.llm.jobs import near_copy_report
from buyerlens.llm.near_copies import (
    BLOCK_BYTES,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from buyerlens.llm.order_minhash import OrderMinHash
from tests.llm.corpus import index_by_id, make_documents, replace_words, generate_prose
from tests.support import column, query, to_records

short_lists = st.lists(st.integers(0, 2), max_size=25)


def edit_distance(first: list, second: list) -> int:
    row = np.arange(len(second) + 1)
    items = np.array(second, object)
    offsets = row.copy()
    for item in first:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (items != item)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def brute_force_clusters(texts: list[str | None]) -> list[int]:
    words = [(text or "").lower().split() for text in texts]
    shingle_counts = [
        Counter(tuple(doc[i : i + 5]) for i in range(max(len(doc) - 4, 1)))
        for doc in words
    ]
    shingles = [
        {(shingle, n) for shingle, count in counts.items() for n in range(count)}
        for counts in shingle_counts
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        n_shared = len(shingles[i] & shingles[j])
        if 5 * n_shared >= 4 * (len(shingles[i]) + len(shingles[j]) - n_shared):
            max_length = max(len(words[i]), len(words[j]))
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            if min_id != max_id and 5 * edit_distance(words[i], words[j]) <= max_length:
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


def get_cluster_ids(spark, texts, **options) -> list[int]:
    rows = index_by_id(cluster_near_duplicates(make_documents(spark, texts), **options))
    return [rows[doc_id]["class_id"] for doc_id in range(len(texts))]


def swap_halves(text: str) -> str:
    words = text.split()
    return " ".join(words[len(words) // 2 :] + words[: len(words) // 2])


@settings(deadline=None, max_examples=300)
@given(short_lists, short_lists)
def test_banded_alignment_matches_reference_edit_distance(first, second):
    distance = edit_distance(first, second)
    pair = (np.array(first), np.array(second))
    assert within_edit_distance(*pair, distance) and not within_edit_distance(
        *pair, distance - 1
    )


def test_band_collision_rate_reflects_similarity_and_word_order():
    text = generate_prose(0, 904)
    minhash = OrderMinHash(n_bands=2000)
    texts = [
        text,
        replace_words(text, range(20, 820, 40)),
        swap_halves(text),
        f"{text} {text}",
    ]
    original, *variants = np.array(minhash.sketches(pa.array(texts)).to_pylist())
    at_threshold, swapped, doubled = (
        (original == variant).mean() for variant in variants
    )
    assert at_threshold == pytest.approx(0.8**4, abs=0.04)
    assert swapped == pytest.approx(2 * 0.5**4, abs=0.03)
    assert doubled == pytest.approx(0.5**4, abs=0.03)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((700, leaf) for leaf in range(500, 600)),
        (900, 900),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in (*range(501, 600), 700)
    ]


def test_clustering_handles_threshold_word_order_and_edge_cases(spark):
    text = generate_prose(0, 49)
    shorter = generate_prose(1, 48)
    long_text = generate_prose(2, 60_000)
    texts = [
        text,
        replace_words(text, {20}),
        shorter,
        replace_words(shorter, {20}),
        long_text,
        replace_words(long_text, {5, 59_000}),
    ]
    texts += [
        generate_prose(3, 400),
        swap_halves(generate_prose(3, 400)),
        None,
        "",
        " ",
        "a b",
        "A\nb",
        "b a",
    ]
    assert get_cluster_ids(spark, texts) == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        8,
        11,
        11,
        13,
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 8192])
def test_clusters_match_brute_force_for_variants_chains_and_shared_passages(
    spark, block_bytes
):
    rng = random.Random(0)
    base = generate_prose(0, 150)
    passage = generate_prose(1, 120)
    texts = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 5)), f"w{n}x")
        for n in range(70)
    ]
    chain = [generate_prose(2, 200)]
    for step in range(25):
        chain.append(replace_words(chain[-1], rng.sample(range(200), 3), f"s{step}x"))
    overlapping = [
        f"{generate_prose(seed, rng.randint(5, 60))} {passage}"
        for seed in range(10, 90)
    ]
    texts += (
        chain
        + overlapping
        + [replace_words(text, {2}) for text in overlapping[::4]]
        + [overlapping[1]] * 30
    )
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 50 < len(set(expected)) < 150
    assert get_cluster_ids(spark, texts, block_bytes=block_bytes) == expected


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_prose(0, 100)
    rows = [
        (4, replace_words(text, {9})),
        (3, text),
        (3, text),
        (None, text),
        (None, text),
        (8, "else"),
    ]
    docs = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(column(to_records(deduped_df), "doc_id")) == {3: 1, 8: 1, None: 2}


def test_duplicate_id_keeps_min_text_unless_cluster_has_lower_id(spark):
    text = generate_prose(0, 100)
    rows = [
        (1, "b"),
        (1, "a"),
        (2, "c"),
        (2, None),
        (3, text),
        (4, text),
        (4, replace_words(text, {9})),
    ]
    deduped_df = drop_near_duplicates(make_documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert sorted(deduped_df.collect()) == [(1, "a"), (2, None), (3, text)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    texts = column(
        query(small_dir, "SELECT text FROM documents ORDER BY doc_id"), "text"
    )
    report = to_records(near_copy_report(spark, small_dir).orderBy("doc_id"))
    assert column(report, "class_id") == brute_force_clusters(texts)
