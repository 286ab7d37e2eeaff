"""Tests for fitting on weighted cells, scoring edge cases, and exporting trees as node rows."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier

from buyerlens import Boosting
from buyerlens.operators import binning, histogram_fit
from buyerlens.operators.binning import FeatureBins
from buyerlens.operators.boosting import (
    InsufficientTrainingDataError,
    bin_examples,
    fit_model,
    fit_trees,
    compute_staged_log_losses,
    compute_model_curve,
    compute_roc_auc,
    score,
    score_by_cell,
)
from buyerlens.operators.model_export import to_node_rows
from buyerlens.settings import FEATURES
from buyerlens.sources import models
from buyerlens.sources.snapshots import read_snapshots
from tests.odd_tables import make_shopper_snapshots, write_tables
from tests.support import (
    assert_same_rows,
    column,
    get_file_mtimes,
    reference_margin,
    to_records,
    get_model_trees,
)

# max_bins is lower than the number of distinct categorical values.
SMALL_BOOSTING = Boosting(max_iter=4, max_depth=4, max_bins=5, min_instances=40)


@pytest.fixture(scope="module")
def odd_examples(spark, odd_dir):
    labeled_df = read_snapshots(spark, odd_dir).withColumnRenamed(
        "label_category1", "label"
    )
    return labeled_df.where("label in (0, 1)").select("label", *FEATURES)


@pytest.fixture(scope="module")
def odd_model(odd_examples):
    return fit_model(odd_examples, FEATURES, SMALL_BOOSTING)


@pytest.fixture(scope="module")
def folder(spark, odd_model, tmp_path_factory):
    model_dir = f"{tmp_path_factory.mktemp('saved')}/model"
    models.save_model(spark, odd_model, model_dir, SMALL_BOOSTING)
    return model_dir


def predict_margins(model, df) -> list[float]:
    return column(to_records(score(model, df).select("margin")), "margin")


def test_fit_on_weighted_cells_matches_mllib_fit_on_all_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"profile_snapshots": make_shopper_snapshots(range(20))}
    )
    features = ["gender", "visits_30d", "spend_30d"]
    train_df = read_snapshots(spark, data_dir).selectExpr(
        "label_category2 AS label", *features
    )
    binned = bin_examples(train_df, features, SMALL_BOOSTING)
    assert binned.n_train == 3000 and binned.cells.count() <= 2 * 3 * 5 * 5

    bins = FeatureBins.learn(train_df, features, SMALL_BOOSTING)
    encoded_df = bins.mark_ordered(PipelineModel(bins.stages()).transform(train_df))
    mllib_gbt = GBTClassifier(maxIter=4, maxDepth=4, maxBins=5, minInstancesPerNode=40)
    vectors_df = PipelineModel(bins.vector_stages(encoded_df)).transform(encoded_df)
    reference_model = PipelineModel([*binned.encoder, mllib_gbt.fit(vectors_df)])
    model = fit_trees(binned, SMALL_BOOSTING)
    assert predict_margins(model, train_df) == pytest.approx(
        predict_margins(reference_model, train_df)
    )

    signed_labels = 2 * np.array(column(to_records(train_df), "label")) - 1
    log_loss = np.logaddexp(
        0, -2 * signed_labels * predict_margins(model, train_df)
    ).mean()
    assert compute_staged_log_losses(model, binned, held_out=False)[
        -1
    ] == pytest.approx(log_loss)


def test_spark_job_count_does_not_grow_with_tree_count_or_depth(spark, odd_examples):
    binned = bin_examples(odd_examples, FEATURES, SMALL_BOOSTING)
    sc = spark.sparkContext

    def count_fit_jobs(boosting: Boosting) -> int:
        sc.setLocalProperty("spark.jobGroup.id", str(boosting))
        try:
            assert (
                fit_trees(binned, boosting).stages[-1].getNumTrees == boosting.max_iter
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(str(boosting)))

    assert (
        0
        < count_fit_jobs(replace(SMALL_BOOSTING, max_iter=30, max_depth=12))
        <= count_fit_jobs(SMALL_BOOSTING)
    )


@pytest.mark.parametrize("bound", ["MAX_ENTRIES", "MAX_COUNTERS"])
def test_oversized_histogram_fallback_matches_single_task_fit(
    odd_examples, monkeypatch, bound
):
    deep_boosting = Boosting(max_iter=6, max_depth=12, min_instances=40)
    single_task_model = fit_model(odd_examples, FEATURES, deep_boosting)
    monkeypatch.setattr(histogram_fit, bound, 0)
    monkeypatch.setattr(histogram_fit, "_grown_nodes", Mock(side_effect=AssertionError))
    level_wise_model = fit_model(odd_examples, FEATURES, deep_boosting)
    assert predict_margins(single_task_model, odd_examples) == pytest.approx(
        predict_margins(level_wise_model, odd_examples)
    )
    single_task_gbt = single_task_model.stages[-1]
    level_wise_gbt = level_wise_model.stages[-1]
    assert (
        single_task_gbt.totalNumNodes == level_wise_gbt.totalNumNodes
        and single_task_gbt.treeWeights == level_wise_gbt.treeWeights
    )
    assert single_task_gbt.featureImportances.toArray() == pytest.approx(
        level_wise_gbt.featureImportances.toArray()
    )


def test_fit_rejects_non_binary_labels(spark):
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        fit_model(
            spark.range(3).selectExpr("id AS visits_30d", "id AS label"), ["visits_30d"]
        )


def test_model_distinguishes_more_categorical_values_than_max_bins(spark):
    df = spark.range(64_000).selectExpr(
        "string(id % 64) AS gender", "int(id % 2) AS label"
    )
    model = fit_model(df, ["gender"], Boosting(max_iter=8))
    assert compute_roc_auc(model, df) > 0.99
    unseen_df = spark.createDataFrame([("new",), ("",), (None,)], "gender string")
    assert (
        len(set(predict_margins(model, unseen_df))) == 1
        and np.isfinite(predict_margins(model, unseen_df)).all()
    )


def test_binning_omits_only_rare_values_and_enforces_cardinality_limit(
    spark, monkeypatch
):
    df = spark.createDataFrame(
        [("",)] * 3 + [(None,)] * 3 + [("rare",)] * 2, "gender string"
    )
    bins = FeatureBins.learn(df, ["gender"], Boosting(min_instances=3))
    assert bins.slots == [("gender", ""), ("gender", "unknown")]
    monkeypatch.setattr(binning, "MAX_WORDS", 2)
    with pytest.raises(ValueError, match="3 values"):
        FeatureBins.learn(df, ["gender"], Boosting(min_instances=2))


def test_model_is_independent_of_input_partitioning(odd_examples, odd_model):
    refitted_model = fit_model(odd_examples.repartition(5), FEATURES, SMALL_BOOSTING)
    assert predict_margins(refitted_model, odd_examples) == predict_margins(
        odd_model, odd_examples
    )


@pytest.mark.parametrize("n_rows", [1, 3])
def test_tiny_training_set_yields_constant_model_that_scores_unseen_values(
    odd_examples, n_rows
):
    model = fit_model(odd_examples.limit(n_rows), FEATURES, Boosting(max_iter=2))
    margins = predict_margins(model, odd_examples)
    assert len(margins) == odd_examples.count()
    assert len(set(margins)) == 1 and np.isfinite(margins[0])


def test_fit_raises_without_rows_or_features(odd_examples):
    with pytest.raises(InsufficientTrainingDataError):
        fit_model(odd_examples.where("label = 7"), FEATURES)
    with pytest.raises(ValueError, match="feature"):
        fit_model(odd_examples, ["user_id", "label"])


def test_saved_model_loads_with_standard_mllib(spark, odd_examples, odd_model, folder):
    assert predict_margins(PipelineModel.load(folder), odd_examples) == predict_margins(
        odd_model, odd_examples
    )
    assert models.load_settings(spark, folder) == SMALL_BOOSTING


def test_failed_save_preserves_existing_model(spark, odd_model, folder, monkeypatch):
    mtimes_before = get_file_mtimes(f"{folder}/..")
    monkeypatch.setattr(
        models.files, "write_text", Mock(side_effect=OSError("made-up outage"))
    )
    with pytest.raises(OSError, match="outage"):
        models.save_model(spark, odd_model, folder, SMALL_BOOSTING)
    assert get_file_mtimes(f"{folder}/..") == mtimes_before


def test_load_rejects_model_without_completion_marker(spark, odd_model, tmp_path):
    odd_model.save(f"{tmp_path}/model")
    with pytest.raises(FileNotFoundError, match="completely saved"):
        models.load_model(spark, f"{tmp_path}/model")


def test_exported_nodes_match_pipeline_scores_on_raw_profiles(
    spark, odd_examples, odd_model, folder
):
    bins = FeatureBins.of_model(odd_model)
    weights = odd_model.stages[-1].treeWeights
    nodes = to_records(to_node_rows(models.read_trees(spark, folder), weights, bins))
    trees = get_model_trees([node | {"model_id": 0} for node in nodes], 0)
    margins = [reference_margin(trees, row) for row in to_records(odd_examples)]
    assert margins == pytest.approx(predict_margins(odd_model, odd_examples))
    assert set(column(nodes, "feature")) == {None, *FEATURES}
    assert min(column(nodes, "n_rows")) >= SMALL_BOOSTING.min_instances
    assert {tree[0]["n_rows"] for tree in trees.values()} == {len(margins)}


@pytest.fixture
def walked(monkeypatch):
    """Capture every DataFrame that a GBT model transforms during the test."""
    captured_dfs = []
    original_transform = GBTClassificationModel._transform

    def spy_transform(model, df):
        captured_dfs.append(df)
        return original_transform(model, df)

    monkeypatch.setattr(GBTClassificationModel, "_transform", spy_transform)
    return captured_dfs


def test_large_model_curve_distributes_cells_across_cores(
    spark, odd_examples, odd_model, walked, monkeypatch
):
    expected = to_records(compute_model_curve(odd_model, odd_examples))
    monkeypatch.setattr("buyerlens.operators.boosting._NODES_WORTH_ARRANGING", 0)
    assert_same_rows(to_records(compute_model_curve(odd_model, odd_examples)), expected)
    assert walked[-1].rdd.getNumPartitions() >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_rows_with_identical_bins_are_scored_once(odd_examples, odd_model, walked):
    duplicated_df = odd_examples.union(odd_examples)
    scores = to_records(score_by_cell(odd_model, duplicated_df))
    (cells_df,) = walked
    assert cells_df.count() < odd_examples.count()
    assert_same_rows(scores, to_records(score(odd_model, duplicated_df)))
