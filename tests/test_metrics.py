"""Tests for exact, binned and bootstrapped AUC, and for Platt scaling."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col

from buyerlens.operators.binned_metrics import compute_binned_auc
from buyerlens.operators.bootstrap import compute_pr_auc_intervals
from buyerlens.operators.calibration import fit_platt_scaling
from buyerlens.operators.metrics import compute_exact_auc
from buyerlens.plans.evaluation.areas import (
    binned_auc,
    bootstrap_pr_auc_interval,
    write_model_summaries,
)
from buyerlens.plans.evaluation.calibration import fit_sigmoid_calibration
from buyerlens.sources.tables import create_local_table
from tests.odd_tables import october, write_tables
from tests.support import column, group_rows, pr_auc, query, to_records, roc_auc

VALID_PREDICTIONS_SQL = (
    "FROM past_predictions WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 "
    "AND NOT isnan(probability)"
)


def make_edge_case_rankings(size: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return (labels, probabilities) edge cases for binning, resampling and optimizers."""
    rng = np.random.default_rng(3)
    scores, noise = rng.random(size), rng.random(size)
    labels = (noise < scores**2).astype(int)
    return {
        "plain": (labels, scores),
        "rare positives": ((noise < scores**60).astype(int), scores),
        "one heavy tie": (labels, np.where(abs(scores - 0.6) < 0.2, 0.6, scores)),
        "two values": (labels, scores.round()),
        "squeezed": (labels, 0.5 + scores * 1e-7),
        "separable": ((scores > 0.9).astype(int), scores),
        "reversed": (labels, 1 - scores),
    }


def rankings_to_df(spark, rankings):
    rows = [
        (name, label, score)
        for name, (labels, scores) in rankings.items()
        for label, score in zip(labels.tolist(), scores.tolist())
    ]
    return create_local_table(spark, rows, "name string, label int, probability double")


def load_rankings(data_dir, *keys, where="true"):
    groups = group_rows(query(data_dir, f"{VALID_PREDICTIONS_SQL} AND {where}"), *keys)
    return {
        key: (np.array(column(rows, "label")), np.array(column(rows, "probability")))
        for key, rows in groups.items()
    }


def load_runs_with_both_classes(data_dir):
    runs = load_rankings(data_dir, "category", "run_day", where="split = 'test'")
    return {key: run for key, run in runs.items() if 0 < run[0].mean() < 1}


def match_results_to_rankings(result_df, rankings, *keys):
    """Yield each result row with its labels and scores, after checking keys and class counts."""
    rows_by_key = group_rows(to_records(result_df), *keys)
    assert set(rows_by_key) == set(rankings)
    for key, (labels, scores) in rankings.items():
        (row,) = rows_by_key[key]
        assert (row["positives"], row["negatives"]) == (
            labels.sum(),
            (1 - labels).sum(),
        )
        yield row, labels, scores


def assert_auc_close_to_exact(row, labels, scores):
    if len(set(labels)) == 1:
        assert row["roc_auc"] == row["pr_auc"] == labels[0]
    else:
        assert row["roc_auc"] == pytest.approx(roc_auc(labels, scores), abs=0.002)
        assert row["pr_auc"] == pytest.approx(pr_auc(labels, scores), abs=0.01)


def assert_close_to_reference_bootstrap(row, labels, scores):
    assert row["pr_auc"] == pytest.approx(pr_auc(labels, scores))
    assert 0 <= row["low"] <= row["high"] <= 1
    if min(row["positives"], row["negatives"]) >= 50:
        resamples = np.random.default_rng(5).integers(
            len(labels), size=(2000, len(labels))
        )
        low, high = np.percentile(
            [pr_auc(labels[idx], scores[idx]) for idx in resamples], [2.5, 97.5]
        )
        tolerance = 0.3 * (high - low) + 1e-9
        assert (row["low"], row["high"]) == pytest.approx((low, high), abs=tolerance)


def assert_minimizes_loss(row, labels, scores):
    """Assert that the fit minimizes log loss. The loss is convex, so a zero gradient suffices."""
    clipped = scores.clip(0.000001, 0.999999)
    x = np.log(clipped / (1 - clipped))
    positives = row["positives"]
    negatives = row["negatives"]
    target = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    z = row["slope"] * x + row["intercept"]
    residual = np.exp(-np.logaddexp(0, -z)) - target
    gradient = residual.mean(), (residual * (x - x.mean()) / x.std()).mean()
    assert gradient == pytest.approx((0, 0), abs=1e-8)
    assert row["loss"] == pytest.approx(
        (np.logaddexp(0, z) - target * z).mean(), abs=1e-8
    )


def test_exact_auc_matches_spark_evaluator(spark, many_partitions):
    scores = np.linspace(0, 1, 9)
    single_class_rankings = {
        f"only {label}": (np.full(9, label), scores) for label in (0, 1)
    }
    rankings = make_edge_case_rankings(1500) | single_class_rankings
    df = rankings_to_df(spark, rankings)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    for row, _, _ in match_results_to_rankings(
        compute_exact_auc(df, ["name"]), rankings, "name"
    ):
        group_df = df.where(col("name") == row["name"])
        for name, metric in {
            "roc_auc": "areaUnderROC",
            "pr_auc": "areaUnderPR",
        }.items():
            expected = evaluator.setMetricName(metric).evaluate(group_df)
            assert row[name] == pytest.approx(expected, abs=1e-9)


def test_rewriting_summary_overwrites_only_its_own_run(spark, tmp_path):
    def write_summaries(name, *runs):
        rows = [
            dict(
                category="a",
                run_day=october(day),
                split=split,
                label=label,
                probability=0.5,
            )
            for day, split, label in runs
        ]
        data_dir = write_tables(tmp_path / name, {"past_predictions": rows})
        return write_model_summaries(spark, data_dir, f"{tmp_path}/summaries")

    write_summaries("first", (1, "test", 1), (2, "test", 1), (2, "train", 1))
    summaries_df = write_summaries("second", (2, "test", 0)).select(
        "run_day", "split", "roc_auc"
    )
    assert sorted(summaries_df.collect()) == [
        (october(1), "test", 1),
        (october(2), "test", 0),
    ]


class TestBinnedAreas:
    def test_close_to_exact_auc_on_edge_cases(self, spark):
        rankings = make_edge_case_rankings(20_000)
        for case in match_results_to_rankings(
            compute_binned_auc(rankings_to_df(spark, rankings), ["name"]),
            rankings,
            "name",
        ):
            assert_auc_close_to_exact(*case)

    def test_close_to_exact_auc_on_stored_predictions(self, spark, any_dir):
        keys = "category", "run_day", "split"
        for case in match_results_to_rankings(
            binned_auc(spark, any_dir), load_rankings(any_dir, *keys), *keys
        ):
            assert_auc_close_to_exact(*case)


class TestBootstrap:
    def test_close_to_reference_on_edge_cases_with_many_blocks(
        self, spark, many_partitions
    ):
        rankings = make_edge_case_rankings(1000)
        intervals_df = compute_pr_auc_intervals(
            rankings_to_df(spark, rankings), ["name"], block_size=40
        )
        for case in match_results_to_rankings(intervals_df, rankings, "name"):
            assert_close_to_reference_bootstrap(*case)

    def test_close_to_reference_on_stored_predictions(self, spark, any_dir):
        intervals_df = bootstrap_pr_auc_interval(spark, any_dir)
        for case in match_results_to_rankings(
            intervals_df, load_runs_with_both_classes(any_dir), "category", "run_day"
        ):
            assert_close_to_reference_bootstrap(*case)

    def test_intervals_are_independent_of_partitioning(self, spark):
        df = rankings_to_df(spark, make_edge_case_rankings(200))
        first_df, second_df = (
            compute_pr_auc_intervals(df.repartition(n), ["name"]) for n in (1, 5)
        )
        assert sorted(first_df.collect()) == sorted(second_df.collect())


class TestSigmoids:
    def test_minimizes_loss_on_edge_cases(self, spark, many_partitions):
        rankings = make_edge_case_rankings(5000) | {
            "two rows": (np.array([0, 1]), np.array([0.0, 1.0]))
        }
        labels, scores = rankings["squeezed"]
        rankings["far outlier"] = np.append(labels, 0), np.append(scores, 1.0)
        for case in match_results_to_rankings(
            fit_platt_scaling(rankings_to_df(spark, rankings), ["name"]),
            rankings,
            "name",
        ):
            assert_minimizes_loss(*case)

    def test_minimizes_loss_on_stored_predictions(self, spark, any_dir):
        runs = load_runs_with_both_classes(any_dir)
        non_constant_runs = {
            key: run for key, run in runs.items() if np.ptp(run[1].clip(1e-6, 1 - 1e-6))
        }
        for case in match_results_to_rankings(
            fit_sigmoid_calibration(spark, any_dir),
            non_constant_runs,
            "category",
            "run_day",
        ):
            assert_minimizes_loss(*case)
