"""Tests for the physical plan properties that jobs rely on at cluster scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from buyerlens import Boosting, Method, TrainingRun
from buyerlens.jobs import JOBS
from buyerlens.operators.audiences import with_standing
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.plans.training_sets.prepare import assign_splits, build_window_request
from buyerlens.sources.snapshots import SnapshotStore, read_snapshots
from buyerlens.sources.sound_days import with_sound_days
from tests.support import assert_same_rows, plan_of, to_records

SINGLE_STUMP_RUN = TrainingRun(
    categories=["category1"], boosting=Boosting(max_iter=1, max_depth=1)
)


def find_snapshot_scans(dfs) -> list[str]:
    return re.findall(r"FileScan .*profile_snapshots.*", "\n".join(map(plan_of, dfs)))


def get_final_plan(df) -> str:
    df.collect()
    return plan_of(df).split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "name",
    [
        "window_class_ratio",
        "latest_example_per_user",
        "user_level_split",
        "segment_positive_rates",
    ],
)
def test_window_jobs_scan_once_with_predicate_pushdown_and_column_pruning(
    spark, small_dir, name
):
    plan = get_final_plan(JOBS[name](spark, small_dir))
    (scan,) = re.findall(r"FileScan .*", plan)
    assert "EqualTo(grass_region,TW)" in scan and "In(grass_date" in scan
    assert "last_search" not in scan and "label_category5" not in scan
    assert len(re.findall(r"- Exchange hashpartitioning\(user_id", plan)) == 1
    assert "Python" not in plan


def test_all_categories_are_counted_in_one_scan_before_explode(spark, small_dir):
    plan = plan_of(JOBS["positive_share_report"](spark, small_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")


def test_unpivoting_labels_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in plan_of(JOBS["labels_to_long"](spark, small_dir))


def test_row_level_split_of_snapshot_store_does_not_shuffle(spark, odd_dir, tmp_path):
    store = SnapshotStore.create(read_snapshots(spark, odd_dir), str(tmp_path))
    run = TrainingRun(method=Method.EVERY_ROW)
    window = with_sound_days(
        spark, store.root, build_window_request(run), lambda days: days.rows
    )
    assert "hashpartitioning" not in plan_of(assign_splits(window, run))


def test_method_comparison_scans_window_once_with_pruning(spark, odd_dir, staged):
    JOBS["compare_example_methods"](spark, odd_dir, SINGLE_STUMP_RUN)
    next_day_scan, window_scan = find_snapshot_scans(staged)
    assert "In(grass_date" in window_scan
    assert not re.search("last_search|label_category2", next_day_scan + window_scan)


def test_all_regions_share_one_next_day_scan(spark, odd_dir, staged):
    scores_df = JOBS["train_region_models"](spark, odd_dir, SINGLE_STUMP_RUN)
    scans = find_snapshot_scans([*staged, scores_df])
    assert sum("EqualTo(grass_date,2020-11-01)" in scan for scan in scans) == 1
    assert plan_of(scores_df).count("FileScan") == 1


def test_leaf_refresh_stages_leaf_assignments_once(spark, small_dir, staged):
    JOBS["refresh_leaf_values"](spark, small_dir)
    leaf_columns, *margin_column_lists = [df.columns for df in staged]
    assert "stop_0" in leaf_columns and len(margin_column_lists) > 1
    assert all(columns == ["route_id", "margin"] for columns in margin_column_lists)


def test_percentile_rank_uses_skew_join_for_tied_scores(
    spark, settings, many_partitions
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    scores_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "'a' AS category",
        "date '2020-11-01' AS score_day",
        "id AS user_id",
        "if(id % 10 = 0, id / 1e6, 0.5D) AS probability",
    )
    assert "skew=true" in get_final_plan(
        with_standing(scores_df).agg(F.max("user_id"), F.max("standing"))
    )


@pytest.mark.parametrize(
    ("width", "join"), [(10, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, width, join):
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), width))
    joined_df = spark.range(1000).join(
        broadcast_if_small(lookup_df, max_bytes=10_000), "id"
    )
    assert join in get_final_plan(joined_df)
    assert joined_df.count() == 10


@pytest.mark.parametrize(
    "name", ["roc_pr_curves", "best_category_per_user", "explain_scores"]
)
def test_results_are_unchanged_after_executor_loss(
    spark, odd_dir, many_partitions, name
):
    result_df = JOBS[name](spark, odd_dir)
    expected = to_records(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert_same_rows(to_records(result_df), expected)
