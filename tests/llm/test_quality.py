"""Tests for document statistics, gradient-boosted trees and the quality classifier built on them."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from buyerlens.llm.document_statistics import (
    STATISTIC_NAMES,
    compute_document_statistics,
)
from buyerlens.llm.histogram_trees import TreeSettings, fit_trees
from buyerlens.llm.jobs import quality_scores
from buyerlens.llm.quality import drop_low_quality, fit_quality_model, quality_score
from tests.llm.corpus import index_by_id, make_documents, generate_prose
from tests.support import column, query, to_records, roc_auc

# Every third text is a synthetic low-quality example: uppercased, with exclamation marks added.
TEXTS = [
    (
        generate_prose(seed, 80)
        if seed % 3
        else generate_prose(seed, 80).upper().replace(" ", "!! ")
    )
    for seed in range(90)
]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(len(TEXTS))]


def fit_test_model(spark, labels, texts=TEXTS, **options):
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    return fit_quality_model(make_documents(spark, texts), labels_df, **options)


def test_statistics_match_hand_computed_values():
    row = dict(
        zip(
            STATISTIC_NAMES,
            compute_document_statistics(pa.array(["the cat\nthe cat\nSat 42."]))[0],
        )
    )
    expected = dict(
        n_bytes=23,
        n_words=6,
        n_lines=3,
        mean_word_length=3,
        digit_share=2 / 23,
        stop_word_share=2 / 6,
        repeated_word_share=2 / 6,
        repeated_2_gram_share=1 / 5,
        repeated_line_share=1 / 3,
        top_line_share=2 / 3,
        finished_line_share=1 / 3,
    )
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    texts = ["", "end", "end", "\n", "Stop.", "é" * 9, "", *TEXTS[:3], ""]
    batch_stats = compute_document_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all()
    assert (
        batch_stats
        == [compute_document_statistics(pa.array([text]))[0] for text in texts]
    ).all()


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).normal(size=(4000, 3)).astype(np.float32)
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.4)
    model = fit_trees(rows[:3000], labels[:3000], TreeSettings())
    probabilities = model.probabilities(rows[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97
    for row, probability in zip(rows[3000:3020], probabilities):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (1 if row[features[node]] <= thresholds[node] else 2)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_training_ignores_held_out_invalid_and_duplicate_labels(spark):
    flipped = [
        (doc_id, label ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0))
        for doc_id, label in LABELS
    ]
    noisy = [*flipped, *flipped[:9], (1, None), (2, 7), (None, 0), (1234, 0)]
    assert flipped != LABELS
    assert (
        fit_test_model(spark, noisy).leaves == fit_test_model(spark, LABELS).leaves
    ).all()


def test_model_fit_on_subsample_drops_low_quality_and_preserves_schema(spark):
    docs = make_documents(spark, TEXTS)
    filtered_df = drop_low_quality(docs, fit_test_model(spark, LABELS, max_examples=40))
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(index_by_id(filtered_df)) == [
        doc_id for doc_id, label in LABELS if label
    ]


def test_edge_case_texts_get_valid_scores(spark):
    docs = make_documents(
        spark, [None, "", "\n", "x" * 2_000_000, generate_prose(1, 200_000)]
    )
    scored_df = docs.select(
        "doc_id", quality_score(fit_test_model(spark, LABELS)).alias("score")
    )
    scores = column(to_records(scored_df.orderBy("doc_id")), "score")
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_score_defaults_to_half_without_training_data(spark):
    for model in (fit_test_model(spark, []), fit_test_model(spark, LABELS, texts=[])):
        assert (
            make_documents(spark, ["a"]).select(quality_score(model)).first()[0] == 0.5
        )
        assert drop_low_quality(make_documents(spark, []), model).count() == 0


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    scores = index_by_id(quality_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labelled = [row | scores[row["doc_id"]] for row in query(large_dir, "FROM labels")]
    held_out = [row for row in labelled if row["held_out"]]
    assert roc_auc(column(held_out, "quality"), column(held_out, "score")) > 0.99
    assert np.mean([row["predicted"] == row["quality"] for row in held_out]) > 0.98
