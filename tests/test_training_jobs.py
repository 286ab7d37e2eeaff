"""End-to-end tests for training jobs: model persistence, status tracking, skips and resumption."""

from dataclasses import replace
from functools import partial
from inspect import signature
from pathlib import Path

import pytest

from buyerlens import Boosting, Lookback, Method, Sampling, TrainingRun
from buyerlens.jobs import JOBS
from buyerlens.operators.boosting import score
from buyerlens.operators.splitting import split_window
from buyerlens.plans.balance.reports import class_ratio_report
from buyerlens.plans.scoring.maintenance import validate_saved_models
from buyerlens.plans.scoring.serving import score_daily_snapshots
from buyerlens.plans.snapshots.loading import catalog_snapshot_table
from buyerlens.plans.training import daily
from buyerlens.plans.training.backfill import backfill_models, resume_category_training
from buyerlens.plans.training.catalog_run import train_catalog_categories
from buyerlens.plans.training.experiments import (
    BACKTEST_RUN,
    compare_example_methods,
    walk_forward_backtest,
)
from buyerlens.plans.training.next_day import (
    REGION_RUN,
    fit_save_reload_score,
    train_region_models,
)
from buyerlens.plans.training.publishing import publish_model_tables
from buyerlens.plans.training.selection import (
    train_with_early_stopping,
    tune_tree_settings,
)
from buyerlens.settings import FEATURES, SPLITS
from buyerlens.sources.models import (
    load_model,
    load_settings,
    load_save_metadata,
    model_folder,
)
from buyerlens.sources.snapshots import (
    SnapshotStore,
    read_days,
    read_snapshots,
    read_window,
)
from tests.odd_tables import (
    october,
    make_shopper_snapshots,
    make_snapshot,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    column,
    get_file_mtimes,
    group_rows,
    select_fields,
    pr_auc,
    query,
    to_records,
    roc_auc,
    read_stored_rows,
)

TINY_BOOSTING = Boosting(max_iter=3, max_depth=3, min_instances=10)
ONE_CATEGORY_RUN = TrainingRun(categories=["category2"], boosting=TINY_BOOSTING)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    rows = make_shopper_snapshots([day for day in range(15, 35) if day != 25])
    return write_tables(tmp_path_factory.mktemp("shop"), {"profile_snapshots": rows})


@pytest.fixture
def output(tmp_path):
    return str(tmp_path)


def read_statuses(path: str, key: str) -> dict:
    return {row[key]: row["status"] for row in read_stored_rows(path)}


class TestDailyJob:
    def test_results_match_summaries_and_saved_model(self, spark, shop_dir, output):
        categories = ["toys", "category3", "category1"]
        result = daily.train_category_models(
            spark, shop_dir, "2020-10-31", categories, output, boosting=TINY_BOOSTING
        )
        rows = group_rows(to_records(result), "category")
        assert {name: column(group, "split") for name, group in rows.items()} == {
            name: list(SPLITS) for name in categories
        }
        assert set(column(rows["toys"] + rows["category3"], "roc_auc")) == {None}

        model = load_model(spark, f"{output}/models/category1/2020-10-31/model")
        window_df = read_window(spark, shop_dir, Lookback(), "TW")
        scored = to_records(
            score(model, split_window(window_df, ["category1"], FEATURES))
        )
        for row in rows["category1"]:
            split_rows = group_rows(scored, "split")[row["split"]]
            auc_inputs = column(split_rows, "label"), column(split_rows, "probability")
            assert (row["n_rows"], row["positives"]) == (
                len(split_rows),
                sum(column(scored, "label")),
            )
            assert (
                row["roc_auc"] == pytest.approx(roc_auc(*auc_inputs))
                and row["roc_auc"] > 0.85
            )
            assert row["pr_auc"] == pytest.approx(pr_auc(*auc_inputs))

        auc_cols = "category", "split", "roc_auc", "pr_auc"
        summaries = read_stored_rows(f"{output}/summaries")
        assert_same_rows(
            select_fields(summaries, *auc_cols),
            select_fields(rows["category1"], *auc_cols),
        )
        ledger_statuses = dict(toys="failed", category3="skipped", category1="trained")
        assert read_statuses(f"{output}/ledger", "category") == ledger_statuses
        ratio_statuses = dict(toys="error", category3="ok", category1="ok")
        assert read_statuses(f"{output}/class_ratios", "category") == ratio_statuses
        assert (
            column(read_stored_rows(f"{output}/window_reports"), "missing_days")
            == [[october(25)]] * 3
        )

    def test_preparation_failure_is_recorded_for_every_category(
        self, spark, shop_dir, output
    ):
        result = daily.train_category_models(
            spark, shop_dir, output=output, features=["shoe_size"]
        )
        assert (
            select_fields(to_records(result), "n_rows", "roc_auc")
            == [dict(n_rows=0, roc_auc=None)] * 6
        )
        failure = dict(
            status="failed", error="ValueError: the input lacks the columns shoe_size"
        )
        assert (
            select_fields(read_stored_rows(f"{output}/ledger"), *failure)
            == [failure] * 2
        )

    def test_save_failure_does_not_block_next_category(
        self, spark, shop_dir, output, monkeypatch, new_scratch
    ):
        def fake_save_model(_spark, _model, folder, _settings):
            if "category1" in folder:
                raise OSError("made-up outage")

        monkeypatch.setattr(daily, "save_model", fake_save_model)
        options = dict(output=output, boosting=TINY_BOOSTING, method=Method.BY_USER)
        daily.train_category_models(spark, shop_dir, **options)
        errors = {
            row["category"]: row["error"]
            for row in read_stored_rows(f"{output}/ledger")
        }
        assert errors == {"category1": "OSError: made-up outage", "category2": None}
        assert not new_scratch()

    def test_strided_job_counts_all_rows_and_overwrites_model(
        self, spark, odd_dir, output
    ):
        for max_iter in (2, 1):
            boosting = replace(TINY_BOOSTING, max_iter=max_iter)
            result = daily.train_strided_models(
                spark, odd_dir, output=output, boosting=boosting
            )
        (expected,) = query(
            odd_dir,
            "SELECT count(*) FILTER (label_category1 = 1) AS positives, "
            "count(*) FILTER (label_category1 = 0) AS negatives FROM profile_snapshots "
            "WHERE grass_region = 'TW' "
            "AND DATE '2020-10-31' - grass_date IN (FROM range(0, 28, 3))",
        )
        assert (
            select_fields(to_records(result), "positives", "negatives")
            == [expected] * 3
        )
        model = load_model(spark, model_folder(output, "category1", october(31)))
        assert len(model.stages[-1].trees) == 1


def test_backfill_resumes_and_retrains_only_incomplete_models(spark, shop_dir, output):
    days = [october(1), october(24), october(31)]
    run = replace(ONE_CATEGORY_RUN, features=["gender"])
    unknown_category_run = replace(run, categories=["toys", "category2"])
    tasks = resume_category_training(
        spark, shop_dir, days, october(24), unknown_category_run, output
    )
    assert {tuple(task[:4]) for task in tasks.collect()} == {
        (october(1), "category2", "skipped", 1),
        (october(24), "category2", "trained", 1),
        (october(31), "category2", "trained", 2),
        *[(day, "toys", "failed", attempt) for day, attempt in zip(days, (1, 1, 2))],
    }
    assert column(read_stored_rows(f"{output}/ledger"), "status").count("trained") == 2

    complete_dir, incomplete_dir = (
        model_folder(output, "category2", day) for day in days[1:]
    )
    Path(incomplete_dir, "_COMPLETE").unlink()
    mtimes_before = get_file_mtimes(complete_dir)
    backfill_models(spark, shop_dir, days[1:], run, output)
    assert get_file_mtimes(complete_dir) == mtimes_before
    assert load_model(spark, incomplete_dir)


def test_backfill_skips_corrupt_partition(spark, shop_dir, output):
    days = [october(20), october(31)]
    store = SnapshotStore.create(
        read_days(spark, shop_dir, days, "TW"), f"{output}/snapshots"
    )
    # Simulate corruption with a file that is not valid Parquet.
    Path(store.folder("TW", days[1]), "part-broken.parquet").write_text(
        "not a table at all"
    )
    tasks = backfill_models(spark, store.root, days, ONE_CATEGORY_RUN, output)
    assert [task.status for task in tasks.sort("starting_day").collect()] == [
        "trained",
        "skipped",
    ]
    (report,) = read_stored_rows(f"{output}/window_reports/starting_day=2020-10-31")
    assert "part-broken.parquet" in report["skipped_days"][0]["error"]


def test_status_is_trained_with_both_classes_but_empty_train_split(
    spark, tmp_path, output
):
    rows = [make_snapshot(31, user_id=label, label_category2=label) for label in (0, 1)]
    data_dir = write_tables(tmp_path / "data", {"profile_snapshots": rows})
    run = replace(ONE_CATEGORY_RUN, sampling=Sampling(test_share=0.999))
    (task,) = resume_category_training(
        spark, data_dir, [october(31)], run=run
    ).collect()
    assert (task.status, task.n_examples, task.test_roc_auc) == ("trained", 2, None)


class TestCatalog:
    def test_catalog_table_and_path_inputs_give_same_rows(
        self, spark, shop_dir, output
    ):
        catalog_snapshot_table(spark, shop_dir, "lasting", "profiles")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
        assert all(
            warehouse in file for file in spark.table("lasting.profiles").inputFiles()
        )
        root = SnapshotStore.create(read_snapshots(spark, shop_dir), output).root
        for job in (
            class_ratio_report,
            partial(daily.train_category_models, boosting=TINY_BOOSTING),
        ):
            catalog_result = job(spark, "unused", database="lasting", table="profiles")
            assert_same_rows(to_records(catalog_result), to_records(job(spark, root)))

    def test_trains_all_categories_and_overwrites_same_day_results(
        self, spark, odd_dir, new_scratch
    ):
        for day in (24, 31, 31):
            result = train_catalog_categories(
                spark, odd_dir, "results", "days", october(day), TINY_BOOSTING
            )
        rows = {row.category: row for row in result.collect()}
        assert [name for name, row in rows.items() if not row.trained] == ["category4"]
        assert len(rows) == 7 and rows["category4"][2:] == (0, False, None, None)

        stored_by_day = group_rows(
            to_records(spark.table("results.training_results")), "starting_day"
        )
        assert {day.day: len(group) for day, group in stored_by_day.items()} == {
            24: 7,
            31: 7,
        }
        (stored_row,) = group_rows(stored_by_day[october(31)], "category")["category7"]
        assert stored_row["test_roc_auc"] == rows["category7"].test_roc_auc
        assert load_model(spark, stored_row["model_path"]) and not new_scratch()


@pytest.mark.parametrize(
    "name",
    [
        "train_region_models",
        "tune_tree_settings",
        "np_ratio_sweep",
        "walk_forward_backtest",
    ],
)
def test_training_leaves_no_intermediate_data(spark, shop_dir, new_scratch, name):
    assert JOBS[name](spark, shop_dir, ONE_CATEGORY_RUN).collect()
    assert not new_scratch()


def test_reloaded_model_scores_all_edge_case_profiles(spark, odd_dir, output):
    scores = to_records(fit_save_reload_score(spark, odd_dir, ONE_CATEGORY_RUN, output))
    model = load_model(spark, model_folder(output, "category2", october(31)))
    profiles = read_days(spark, odd_dir, [october(32)], "TW")
    expected = score(model, profiles.withColumnRenamed("label_category2", "label"))
    assert_same_rows(scores, to_records(expected.select(*scores[0])))
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in scores)


def test_each_region_is_scored_by_its_own_model(spark, tmp_path, output):
    vn_rows = make_shopper_snapshots(range(29, 33), grass_region="../VN")
    rows = make_shopper_snapshots(range(29, 33))
    rows += [row | {"label_category2": 1 - row["label_category2"]} for row in vn_rows]
    rows += make_shopper_snapshots(
        [31, 32], users=5, grass_region="one class", label_category2=0
    )
    rows += make_shopper_snapshots([32], users=5, grass_region="new")
    data_dir = write_tables(tmp_path / "data", {"profile_snapshots": rows})

    result = train_region_models(
        spark, data_dir, replace(REGION_RUN, boosting=TINY_BOOSTING), output
    )
    regions = group_rows(to_records(result), "grass_region")
    for name in ("TW", "../VN"):
        assert column(regions[name], "has_model") == [True] * 150
        assert (
            roc_auc(
                column(regions[name], "label"), column(regions[name], "probability")
            )
            > 0.7
        )
    for name in ("one class", "new"):
        unscored = dict(has_model=False, probability=None)
        assert select_fields(regions[name], *unscored) == [unscored] * 5
    expected = {
        "TW": "trained",
        "../VN": "trained",
        "one class": "skipped",
        "new": "skipped",
    }
    assert read_statuses(f"{output}/region_outcomes", "grass_region") == expected
    assert len(list(tmp_path.glob("models/*/category2/2020-10-31/model"))) == 2


def test_early_stopping_keeps_trees_up_to_best_iteration(spark, shop_dir, output):
    overfitting_run = replace(
        ONE_CATEGORY_RUN, boosting=Boosting(max_depth=5, min_instances=10)
    )
    losses = to_records(
        train_with_early_stopping(spark, shop_dir, overfitting_run, output)
    )
    assert column(losses, "round_no") == list(range(1, len(losses) + 1))
    assert losses[-1]["validation_loss"] == min(column(losses, "validation_loss"))
    model = load_model(spark, model_folder(output, "category2", october(31)))
    assert len(model.stages[-1].trees) == len(losses) < Boosting.max_iter
    assert set(column(read_stored_rows(f"{output}/summaries"), "split")) == set(SPLITS)


def test_tuning_saves_and_tests_only_simplest_top_scoring_model(
    spark, shop_dir, output
):
    # The only feature has three values, so depths 4 and 12 produce identical trees.
    run = replace(ONE_CATEGORY_RUN, features=["gender"])
    rows = to_records(
        tune_tree_settings(spark, shop_dir, run, (12, 4), (10, 5000), output)
    )
    (chosen,) = [row for row in rows if row["chosen"]]
    assert (chosen["max_depth"], chosen["min_instances"]) == (4, 10)
    best_auc = chosen["validation_roc_auc"]
    assert sorted(column(rows, "validation_roc_auc")) == [0.5, 0.5, best_auc, best_auc]
    assert [row for row in rows if row["test_roc_auc"] is not None] == [chosen]
    settings = load_settings(spark, model_folder(output, "category2", october(31)))
    assert settings == replace(TINY_BOOSTING, max_depth=4)


def test_backtest_does_not_leak_evaluation_data_into_training(spark, tmp_path):
    next_day_rows = make_shopper_snapshots([32], users=3000, seed=2)
    flipped_rows = [
        row | {"label_category2": 1 - row["label_category2"]} for row in next_day_rows
    ]
    rows = (
        make_shopper_snapshots([29, 30, 31])
        + flipped_rows
        + make_shopper_snapshots([34], seed=3)
    )
    data_dir = write_tables(tmp_path, {"profile_snapshots": rows})
    run = BACKTEST_RUN
    days = [october(28), october(31)]
    result = walk_forward_backtest(
        spark, data_dir, replace(run, boosting=TINY_BOOSTING), days, horizon=3
    )
    metrics = {(row.starting_day.day, row.days_ahead): row for row in result.collect()}
    assert len(metrics) == 6
    assert metrics[31, 1].roc_auc < 0.3 and metrics[31, 3].roc_auc > 0.7
    assert metrics[31, 2][2:] == (0, 0, None, None)
    assert (
        metrics[28, 1].positives + metrics[28, 1].negatives,
        metrics[28, 1].roc_auc,
    ) == (150, None)


def test_each_method_builds_own_examples_and_is_evaluated_on_next_day(spark, shop_dir):
    train_only_sampling = Sampling(np_ratio=1000, test_share=0, validation_share=0)
    run = TrainingRun(
        categories=["category1"], sampling=train_only_sampling, boosting=TINY_BOOSTING
    )
    run = replace(run, features=["visits_30d"])
    trials = compare_example_methods(spark, shop_dir, run).collect()
    distinct = query(
        shop_dir,
        "SELECT DISTINCT user_id, label_category1, visits_30d FROM profile_snapshots "
        "WHERE grass_date BETWEEN '2020-10-22' AND '2020-10-31'",
    )
    assert {trial.method: trial.train_rows for trial in trials} == {
        **dict.fromkeys(["deduplicated", "by_user"], len(distinct)),
        **dict.fromkeys(["per_day", "every_row"], 150 * 9),
        "latest_per_user": 150,
    }
    assert all(
        trial.test_roc_auc is None and trial.next_day_roc_auc > 0.7 for trial in trials
    )


def test_daily_scoring_uses_published_models(spark, shop_dir, tmp_path, output):
    run = TrainingRun(
        categories=["category1", "toys", "category2"], boosting=TINY_BOOSTING
    )
    importances = group_rows(
        to_records(publish_model_tables(spark, shop_dir, run, output)), "category"
    )
    gain_shares = {
        row["feature"]: row["gain_share"] for row in importances["category1"]
    }
    assert tuple(gain_shares) == FEATURES and sum(
        gain_shares.values()
    ) == pytest.approx(1)
    assert gain_shares["visits_30d"] + gain_shares["spend_30d"] > 0.8

    (tmp_path / "profile_snapshots.parquet").symlink_to(
        f"{shop_dir}/profile_snapshots.parquet"
    )
    scores = group_rows(to_records(score_daily_snapshots(spark, output)), "category")
    assert set(scores) == set(importances) == {"category1", "category2"}
    model = load_model(spark, model_folder(output, "category1", october(31)))
    expected = score(
        model, read_days(spark, shop_dir, list(map(october, (32, 33, 34))), "TW")
    )
    expected = expected.select("user_id", "grass_date", "probability")
    assert_same_rows(
        select_fields(scores["category1"], *expected.columns),
        to_records(expected),
        1e-7,
    )


def test_publishing_is_idempotent_and_preserves_save_timestamp(spark, shop_dir, output):
    daily.run_training(spark, shop_dir, ONE_CATEGORY_RUN, output)
    model_id, saved_at = load_save_metadata(
        spark, model_folder(output, "category2", october(31))
    )
    for _ in range(2):
        publish_model_tables(spark, shop_dir, ONE_CATEGORY_RUN, output)
    (model_row,) = read_stored_rows(f"{output}/saved_models.parquet")
    assert (model_row["model_id"], model_row["saved_at"]) == (model_id, saved_at)
    assert column(to_records(validate_saved_models(spark, output)), "verdict") == ["ok"]
    assert signature(publish_model_tables).parameters["run"].default == TrainingRun()


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("train_category_models", 6),
        ("train_strided_models", 3),
        ("train_catalog_categories", 7),
        ("resume_category_training", 9),
        ("fit_save_reload_score", 0),
        ("train_region_models", 0),
        ("train_with_early_stopping", 0),
        ("tune_tree_settings", 4),
        ("np_ratio_sweep", 3),
        ("compare_example_methods", 5),
        ("walk_forward_backtest", 12),
        ("publish_model_tables", 0),
        ("stream_retrain_and_promote", 0),
    ],
)
def test_empty_input_returns_expected_row_count_with_null_auc(
    spark, empty_dir, name, n_rows
):
    rows = to_records(JOBS[name](spark, empty_dir))
    assert len(rows) == n_rows
    assert all(
        value is None
        for row in rows
        for key, value in row.items()
        if key.endswith("auc")
    )
