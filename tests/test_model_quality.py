"""Tests that models outperform the best single-feature baseline on held-out sample data."""

import math

import numpy as np
import pytest

from buyerlens import Lookback, TrainingRun
from buyerlens.operators.splitting import to_training_sets, split_window
from buyerlens.plans.training.daily import train_category_models, train_strided_models
from buyerlens.plans.training.experiments import np_ratio_sweep, walk_forward_backtest
from buyerlens.plans.training.next_day import fit_save_reload_score, train_region_models
from buyerlens.plans.training.selection import (
    train_with_early_stopping,
    tune_tree_settings,
)
from buyerlens.settings import (
    CATEGORIES,
    FEATURES,
    LIGHT_BOOSTING,
    NUMERIC_FEATURES,
    STARTING_DAY,
)
from buyerlens.sources.models import load_model, model_folder
from buyerlens.sources.snapshots import read_window
from tests.support import (
    assert_binomial,
    column,
    group_rows,
    query,
    to_records,
    roc_auc,
)


def best_single_feature_auc(rows: list[dict]) -> float:
    rows = [row for row in rows if row["label"] in (0, 1)]
    feature_values = [
        np.nan_to_num(np.array(column(rows, name), float)) for name in NUMERIC_FEATURES
    ]
    aucs = [roc_auc(column(rows, "label"), feature) for feature in feature_values]
    return max(max(auc, 1 - auc) for auc in aucs)


def load_daily_snapshot(data_dir: str, region: str, date_sql: str) -> list[dict]:
    return query(
        data_dir,
        "SELECT *, label_category2 AS label FROM profile_snapshots "
        f"WHERE grass_region = '{region}' AND grass_date = {date_sql}",
    )


def compute_roc_auc(scores: list[dict]) -> float:
    labeled = [row for row in scores if row["label"] in (0, 1)]
    return roc_auc(column(labeled, "label"), column(labeled, "probability"))


@pytest.fixture(scope="module")
def examples(spark, large_dir):
    return split_window(
        read_window(spark, large_dir, Lookback(), "TW"), CATEGORIES, FEATURES
    )


@pytest.fixture(scope="module")
def to_beat(examples):
    holdout_by_category = group_rows(
        to_records(to_training_sets(examples).test), "category"
    )
    return {
        category: best_single_feature_auc(rows)
        for category, rows in holdout_by_category.items()
    }


def test_daily_models_beat_baseline(spark, large_dir, to_beat):
    for row in train_category_models(
        spark, large_dir, boosting=LIGHT_BOOSTING
    ).collect():
        if row.split == "test":
            assert row.roc_auc > to_beat[row.category]
            assert_binomial(row.n_rows, row.positives + row.negatives, 0.05)


def test_production_size_model_beats_baseline(spark, large_dir, to_beat, tmp_path):
    metrics_df = train_category_models(
        spark, large_dir, categories=["category1"], output=str(tmp_path)
    )
    assert metrics_df.where("split = 'test'").first().roc_auc > to_beat["category1"]
    gbt_model = load_model(
        spark, model_folder(str(tmp_path), "category1", STARTING_DAY)
    ).stages[-1]
    assert (gbt_model.getNumTrees, gbt_model.getMaxDepth()) == (210, 12)


def test_strided_model_beats_baseline_with_expected_split_sizes(spark, large_dir):
    rows = query(
        large_dir,
        "SELECT *, label_category1 AS label FROM profile_snapshots WHERE grass_region = 'TW' "
        "AND DATE '2020-10-31' - grass_date IN (FROM range(0, 28, 3))",
    )
    labels = column(rows, "label")
    latest_labels = column(group_rows(rows, "grass_date")[STARTING_DAY], "label")
    n_examples = labels.count(0) + labels.count(1)
    sampling_fraction = 2 * latest_labels.count(1) / len(latest_labels)
    retained_fraction = (
        0.95 * (labels.count(1) + labels.count(0) * sampling_fraction) / n_examples
    )
    split_probs = dict(
        train=0.8 * retained_fraction, validation=0.2 * retained_fraction, test=0.05
    )
    for row in train_strided_models(
        spark, large_dir, boosting=LIGHT_BOOSTING
    ).collect():
        assert_binomial(row.n_rows, n_examples, split_probs.pop(row.split))
        assert (
            row.roc_auc > best_single_feature_auc(rows)
            and row.pr_auc > labels.count(1) / n_examples
        )
    assert not split_probs


def test_tuned_model_beats_baseline(spark, large_dir, to_beat):
    candidates = tune_tree_settings(spark, large_dir).collect()
    best = max(candidates, key=lambda row: row.validation_roc_auc)
    assert best.chosen and best.test_roc_auc > to_beat["category2"]


def test_higher_np_ratio_lowers_mean_probability(spark, large_dir, examples, to_beat):
    class_counts = dict(
        examples.where("category = 'category1'").groupBy("label").count().collect()
    )
    trial_1x, trial_2x, trial_4x = trials = sorted(
        np_ratio_sweep(spark, large_dir).collect()
    )
    assert (
        trial_1x.mean_probability
        > trial_2x.mean_probability
        > trial_4x.mean_probability
    )
    for trial in trials:
        assert trial.roc_auc > to_beat["category1"]
        assert trial.fraction == pytest.approx(
            trial.np_ratio * class_counts[1] / class_counts[0]
        )
        expected = 0.95 * 0.8 * class_counts[1] * (1 + trial.np_ratio)
        assert trial.train_rows == pytest.approx(expected, abs=5 * math.sqrt(expected))


def test_next_day_scores_beat_baseline(spark, large_dir):
    run = TrainingRun(categories=["category2"], boosting=LIGHT_BOOSTING)
    scores = to_records(fit_save_reload_score(spark, large_dir, run))
    assert compute_roc_auc(scores) > best_single_feature_auc(
        load_daily_snapshot(large_dir, "TW", "'2020-11-01'")
    )


def test_region_models_beat_baseline(spark, large_dir):
    scores_by_region = group_rows(
        to_records(train_region_models(spark, large_dir)), "grass_region"
    )
    assert len(scores_by_region) > 1
    for region, scores in scores_by_region.items():
        profiles = load_daily_snapshot(large_dir, region, "'2020-11-01'")
        assert len(scores) == len(profiles)
        assert compute_roc_auc(scores) > best_single_feature_auc(profiles)


def test_backtested_models_beat_baseline(spark, large_dir):
    for row in walk_forward_backtest(spark, large_dir).collect():
        eval_rows = load_daily_snapshot(
            large_dir, "TW", f"DATE '{row.starting_day}' + {row.days_ahead}"
        )
        labels = column(eval_rows, "label")
        assert (row.positives, row.negatives) == (labels.count(1), labels.count(0))
        assert (
            row.roc_auc > best_single_feature_auc(eval_rows)
            if eval_rows
            else row.roc_auc is None
        )


def test_early_stopped_model_beats_constant_baseline(spark, medium_dir):
    window = read_window(spark, medium_dir, Lookback(), "TW")
    validation_df = to_training_sets(
        split_window(window, ["category2"], FEATURES)
    ).validation
    positive_rate = np.mean(column(to_records(validation_df), "label"))
    baseline_loss = -positive_rate * math.log(positive_rate) - (
        1 - positive_rate
    ) * math.log(1 - positive_rate)
    final_round = max(train_with_early_stopping(spark, medium_dir).collect())
    assert final_round.validation_loss < baseline_loss
