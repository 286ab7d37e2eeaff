"""Tests for reporting jobs, using small inputs and hand-calculated expected results."""

import math
from datetime import datetime

import pytest

from buyerlens.jobs import JOBS
from buyerlens.settings import FEATURES
from tests.odd_tables import NAN, october, make_snapshot, write_tables
from tests.support import assert_same_rows, get_file_mtimes, to_records

RUN = "category1", october(10)

# (label, probability) tuples that rank three of the four positive-negative pairs correctly.
PAIRS_WITH_AUC_075 = [(1, 0.9), (0, 0.6), (1, 0.4), (0, 0.2)]


@pytest.fixture
def check(spark, tmp_path_factory):
    """Return a helper that runs a job and compares its rows with tuples in output column order."""

    def assert_job_output(
        job_name: str, tables: dict, expected: list[tuple], **options
    ) -> None:
        result_df = JOBS[job_name](
            spark, write_tables(tmp_path_factory.mktemp(job_name), tables), **options
        )
        expected_rows = [
            dict(zip(result_df.columns, row, strict=True)) for row in expected
        ]
        assert_same_rows(to_records(result_df), expected_rows)

    return assert_job_output


def make_predictions(
    split: str, pairs: list[tuple], run_day: int = 10, **overrides
) -> list[dict]:
    base_row = dict(
        category="category1", run_day=october(run_day), age_range="any", gender="any"
    )
    return [
        base_row
        | dict(split=split, user_id=user_id, label=label, probability=prob)
        | overrides
        for user_id, (label, prob) in enumerate(pairs)
    ]


def make_scores(
    day: int, probs_by_user: dict, category: str = "category1", hour: int = 8
) -> list[dict]:
    scored_at = datetime(2020, 10, day, hour)
    base_row = dict(category=category, score_day=october(day), scored_at=scored_at)
    return [
        base_row | dict(user_id=user_id, probability=prob)
        for user_id, prob in probs_by_user.items()
    ]


def make_labeled_snapshots(day: int, labels_by_user: dict) -> list[dict]:
    return [
        make_snapshot(day, user_id=user_id, label_category1=label)
        for user_id, label in labels_by_user.items()
    ]


def test_run_requested_windows(check):
    rows = make_labeled_snapshots(30, {1: 1, 2: 0, 3: 0}) + make_labeled_snapshots(
        31, {1: 0, 2: 0, 4: 0}
    )
    requests = [
        dict(request_id=1, production_list=["category1", "toys"]),
        dict(request_id=2, production_list=["category1"], starting_day="2020-10-29"),
        dict(request_id=3, production_list=["category1"], rolling_days=0),
    ]
    null_metrics = (None,) * 4
    expected = [
        (1, "category1", "ok", 2, 1, 4, 0.5),
        (1, "toys", "unknown_category", *null_metrics),
        (2, "category1", "no_data", *null_metrics),
        (3, "category1", "bad_arguments", *null_metrics),
    ]
    check(
        "run_requested_windows",
        dict(profile_snapshots=rows, run_requests=requests),
        expected,
    )


def test_assemble_feature_vectors(check):
    rows = [
        make_snapshot(31, gender="male", visits_30d=2, spend_30d=1.0),
        make_snapshot(31, gender="female", visits_30d=5, spend_30d=NAN),
        make_snapshot(32, user_id=7, gender="male", age_range="new", tenure_months=9),
    ]
    age_one_hot = [0.0, 1.0]
    gender_one_hot = [0.0, 1.0, 0.0]
    numeric_features = [9.0, 3.5, 1.0]
    check(
        "assemble_feature_vectors",
        dict(profile_snapshots=rows),
        [(7, age_one_hot + gender_one_hot + numeric_features)],
    )


def test_feature_drift(check):
    rows = [make_snapshot(31, gender=gender) for gender in "ab"] + [
        make_snapshot(32, gender=gender) for gender in "aaab"
    ]
    psi_by_feature = dict.fromkeys(FEATURES, 0.0) | dict(gender=math.log(3) / 4)
    expected = [
        ("TW", october(32), feature, 4, psi) for feature, psi in psi_by_feature.items()
    ]
    check("feature_drift", dict(profile_snapshots=rows), expected)


def test_single_feature_auc(check):
    rows = [
        make_snapshot(31, label_category1=label, spend_30d=value)
        for label, value in PAIRS_WITH_AUC_075
    ]
    expected = [
        ("category1", "spend_30d", 2, 2, 0.75),
        ("category1", "visits_30d", 2, 2, 0.5),
    ]
    features = ["gender", "spend_30d", "visits_30d"]
    check(
        "single_feature_auc", dict(profile_snapshots=rows), expected, features=features
    )


def test_segment_auc(check):
    rows = make_predictions("test", PAIRS_WITH_AUC_075[:3])
    rows += make_predictions("test", PAIRS_WITH_AUC_075[3:], gender="")
    expected = [
        (*RUN, "age_range", "any", 2, 2, 0.75, 2.1 / 4),
        (*RUN, "gender", "any", 2, 1, 0.5, 1.9 / 3),
        (*RUN, "gender", "", 0, 1, None, 0.2),
    ]
    check("segment_auc", dict(past_predictions=rows), expected)


def test_compare_successive_runs(check):
    misranked_pairs = [(0, 0.9), (0, 0.8), (1, 0.2), (1, 0.1)]
    rows = make_predictions("test", PAIRS_WITH_AUC_075) + make_predictions(
        "test", misranked_pairs, run_day=17
    )
    # Both classes have DeLong placement values 1 and 1/2, whose sample variance is 1/8.
    expected = [
        (*RUN, 0.75, math.sqrt(1 / 16 + 1 / 16), None, "first"),
        ("category1", october(17), 0.0, 0.0, october(10), "worse"),
    ]
    check("compare_successive_runs", dict(past_predictions=rows), expected)


def test_lift_by_decile(check):
    rows = make_predictions("test", [(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.2)])
    expected = [(*RUN, 1, 1, 1, 0.9, 2.0, 0.5), (*RUN, 3, 2, 1, 0.5, 1.0, 1.0)]
    expected += [(*RUN, 8, 1, 0, 0.2, 0.0, 1.0)]
    check("lift_by_decile", dict(past_predictions=rows), expected)


def test_choose_decision_threshold(check):
    # Validation F1 is 2/3, 1/2, 4/5 and 2/3 in descending threshold order.
    test_pairs = [(1, 0.7), (1, 0.5), (0, 0.4), (0, 0.1)]
    rows = make_predictions("validation", PAIRS_WITH_AUC_075) + make_predictions(
        "test", test_pairs
    )
    expected = [
        (*RUN, "default", 0.5, 1, 0, 1, 2, 2 / 3),
        (*RUN, "best_f1", 0.4, 2, 1, 0, 1, 0.8),
    ]
    check("choose_decision_threshold", dict(past_predictions=rows), expected)


def test_calibration_after_downsampling(check):
    test_pairs = [(1, 0.75), (0, 0.75), (0, 0.5), (0, 0.5)]
    rows = make_predictions("train", PAIRS_WITH_AUC_075) + make_predictions(
        "test", test_pairs
    )
    expected = [
        (*RUN, 7, 1 / 3, 2, 0.5, 0.75, 0.5),
        (*RUN, 5, 1 / 3, 2, 0.0, 0.5, 0.25),
    ]
    check("calibration_after_downsampling", dict(past_predictions=rows), expected)


def test_split_audit(check):
    rows = make_predictions("train", PAIRS_WITH_AUC_075[1:], user_id=1)
    rows += make_predictions("test", PAIRS_WITH_AUC_075) * 2
    expected = [
        (*RUN, "train", 1, 2, 2.0, 1, 1, 0, 0),
        (*RUN, "test", 4, 4, 1.0, 4, 0, 1, 2),
    ]
    check("split_audit", dict(past_predictions=rows), expected)


def test_served_score_quality(check):
    scores = make_scores(1, {1: 0.1, 2: 0.4, 3: 0.5}) + make_scores(
        1, {1: 0.8, 2: NAN}, hour=9
    )
    tables = dict(
        served_scores=scores,
        profile_snapshots=make_labeled_snapshots(1, {1: 1, 2: 0, 3: None}),
    )
    expected = [("category1", october(1), 3, 1, 1, 1.0, (0.2**2 + 0.4**2) / 2)]
    check("served_score_quality", tables, expected)


def test_score_drift(check):
    scores = make_scores(1, {1: 0.15, 2: 0.95}) + make_scores(
        3, {1: 0.15, 2: 0.15, 3: 0.15, 4: 0.95}
    )
    expected = [
        ("category1", october(1), 2, 0.55, 0.5, None, None),
        ("category1", october(3), 4, 0.35, 0.25, october(1), math.log(3) / 4),
    ]
    check("score_drift", dict(served_scores=scores), expected)


def test_serving_coverage_includes_days_without_scores(check):
    rows = [
        row for day in (1, 2, 3) for row in make_labeled_snapshots(day, {1: 1, 2: 0})
    ]
    tables = dict(
        profile_snapshots=rows, served_scores=make_scores(2, {1: -1.0, 2: 0.3, 9: 0.3})
    )
    expected = [
        ("category1", october(2), 2, 1, 1, 1, 0.5),
        ("category1", october(3), 2, 2, 1, 0, 0.0),
    ]
    check("serving_coverage", tables, expected, categories=["category1"])


def test_snapshot_arrival_delays_include_days_with_only_late_data(check):
    late_rows = [
        make_snapshot(1, delivery_no=1, loaded_at=datetime(2020, 10, 4)),
        make_snapshot(2, delivery_no=1, loaded_at=datetime(2020, 10, 8)),
    ]
    tables = dict(profile_snapshots=[make_snapshot(1)] * 3, late_snapshots=late_rows)
    expected = [
        ("TW", 1, 3, 0.75, 1, 1, 0, 0),
        ("TW", 3, 0, 0.75, 1, 1, 1, 1),
        ("TW", 6, 1, 1.0, 0, 0, 0, 0),
    ]
    check("snapshot_arrival_delays", tables, expected)


def test_models_needing_retraining(check):
    saved_models = [
        dict(model_id=day, category="category1", model_day=october(day))
        | dict(saved_at=datetime(2020, 10, 21))
        for day in (5, 12)
    ]
    late_rows = [make_snapshot(11, delivery_no=1, loaded_at=datetime(2020, 10, 22))]
    rows = [make_snapshot(2), make_snapshot(3)]
    tables = dict(
        saved_models=saved_models, profile_snapshots=rows, late_snapshots=late_rows
    )
    expected = [
        ("category1", october(5), 5, 2, 0, 0, False),
        ("category1", october(12), 12, 1, 1, 1, True),
    ]
    check("models_needing_retraining", tables, expected)


def test_audience_overlap(check):
    scores = make_scores(1, {1: 0.9, 2: 0.9, 3: 0.5}) + make_scores(
        1, {2: 0.6, 3: 0.6, 4: 0.6}, "category2"
    )
    expected = [(october(1), "category1", "category2", 2, 3, 1, 0.25)]
    check("audience_overlap", dict(served_scores=scores), expected)


def test_export_top_audiences_overwrites_only_exported_days(check, tmp_path):
    probs_by_user = {user_id: min(user_id, 8) / 10 for user_id in range(11)}
    first_expected = [
        ("category1", october(day), 7 + rank, rank, 0.8)
        for day in (1, 2)
        for rank in (1, 2)
    ]
    scores = make_scores(1, probs_by_user) + make_scores(2, probs_by_user)
    check(
        "export_top_audiences",
        dict(served_scores=scores),
        first_expected,
        output=str(tmp_path),
    )
    second_expected = [*first_expected[:2], ("category1", october(2), 50, 1, 0.1)]
    scores = make_scores(2, {50: 0.1})
    check(
        "export_top_audiences",
        dict(served_scores=scores),
        second_expected,
        output=str(tmp_path),
    )


def test_merge_current_scores_resumes_after_last_merged_day(check, tmp_path):
    scores = make_scores(1, {1: 0.9, 2: 0.2})
    unchanged_row = ("category1", 2, october(1), 0.2, None, "stayed_out")
    expected = [("category1", 1, october(1), 0.9, None, "entered"), unchanged_row]
    check(
        "merge_current_scores",
        dict(served_scores=scores),
        expected,
        output=str(tmp_path),
    )
    mtimes_before = get_file_mtimes(tmp_path)

    scores = make_scores(1, {1: 0.0, 2: 0.0}) + make_scores(2, {1: 0.3})
    expected = [("category1", 1, october(2), 0.3, 0.9, "left"), unchanged_row]
    check(
        "merge_current_scores",
        dict(served_scores=scores),
        expected,
        output=str(tmp_path),
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
