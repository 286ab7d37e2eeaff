"""Tests for class rebalancing and splitting: row selection, split proportions and determinism."""

from collections import Counter

import pytest

from buyerlens import Lookback, Sampling, TrainingRun
from buyerlens.operators.balance import count_classes_by_dedup_mode
from buyerlens.operators.splitting import (
    to_training_sets,
    split_window,
    split_with_ratio,
)
from buyerlens.plans.training_sets.builders import (
    build_strided_training_sets,
    build_training_sets,
    downsample_split_given_ratio,
)
from buyerlens.plans.training_sets.rolling import advance_training_window
from buyerlens.settings import CATEGORIES, FEATURES, SPLITS, TEXT_FEATURES
from buyerlens.sources.snapshots import read_window
from buyerlens.sources.tables import create_local_table
from buyerlens.statements import load_sql_statements
from tests.odd_tables import NAN, october, make_snapshot, write_tables
from tests.support import (
    assert_same_rows,
    assert_split_shares,
    column,
    get_file_mtimes,
    group_rows,
    select_fields,
    query,
    to_records,
    read_stored_rows,
)

EXAMPLE_COLUMNS = "category", "user_id", "label", "age_range", "gender"
EXAMPLES_SQL = """
    SELECT category, grass_date, user_id, label,
        coalesce(age_range, 'unknown') AS age_range, coalesce(gender, 'unknown') AS gender
    FROM profile_snapshots, (
        VALUES ('category1', label_category1), ('category2', label_category2)
    ) AS l(category, label)
    WHERE grass_region = 'TW'
        AND DATE '2020-10-31' - grass_date IN (FROM range(0, {days}, {stride}))
"""


def filter_valid_labels(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["label"] in (0, 1)]


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


class TestDeduplicatedSets:
    def test_rows_sampling_fractions_and_split_proportions(self, spark, data_dir):
        rows = to_records(build_training_sets(spark, data_dir))
        examples = filter_valid_labels(
            query(data_dir, EXAMPLES_SQL.format(days=10, stride=1))
        )
        distinct = [
            duplicates[0]
            for duplicates in group_rows(examples, *EXAMPLE_COLUMNS).values()
        ]
        assert_same_rows(
            select_fields(rows, *EXAMPLE_COLUMNS),
            select_fields(distinct, *EXAMPLE_COLUMNS),
        )
        for group in group_rows(rows, "category").values():
            class_counts = Counter(column(group, "label"))
            fraction = min(1, 2 * class_counts[1] / class_counts[0])
            assert set(column(group, "fraction")) == {fraction}
            assert_split_shares(group, fraction)

    def test_split_is_invariant_to_order_partitioning_and_duplicates(
        self, spark, odd_dir
    ):
        window_df = read_window(spark, odd_dir, Lookback(), "TW")
        shuffled_df = (
            window_df.unionAll(window_df).repartition(7).sortWithinPartitions("gender")
        )
        first, second = (
            split_window(df, CATEGORIES, FEATURES) for df in (window_df, shuffled_df)
        )
        assert_same_rows(to_records(second), to_records(first))

    def test_window_without_negatives_is_not_downsampled(self, spark, odd_dir):
        window_df = read_window(spark, odd_dir, Lookback(), "TW")
        rows = to_records(split_window(window_df, ["category4"], TEXT_FEATURES))
        assert set(column(rows, "fraction")) == {1}
        assert set(column(rows, "split")) == set(SPLITS)

    def test_overwrites_day_partition_and_reports_unknown_categories(
        self, spark, odd_dir, tmp_path
    ):
        output = str(tmp_path)
        build_training_sets(
            spark, odd_dir, Lookback(october(24)), ["category2"], output=output
        )
        build_training_sets(spark, odd_dir, categories=["category1"], output=output)
        mtimes_before = get_file_mtimes(tmp_path / "sets/starting_day=2020-10-24")

        overrides = dict(
            features=["gender"], sampling=Sampling(0.5, test_share=0), output=output
        )
        result = build_training_sets(
            spark, odd_dir, categories=["toys", "category1"], **overrides
        )
        window_df = read_window(spark, odd_dir, Lookback(), "TW")
        expected = to_records(
            split_window(window_df, ["category1"], ["gender"], overrides["sampling"])
        )
        written = read_stored_rows(tmp_path / "sets/starting_day=2020-10-31")
        assert_same_rows(select_fields(written, *result.columns), expected)
        assert_same_rows(to_records(result), expected)
        assert (
            mtimes_before
            and get_file_mtimes(tmp_path / "sets/starting_day=2020-10-24")
            == mtimes_before
        )

        reports = group_rows(
            read_stored_rows(tmp_path / "window_reports/starting_day=2020-10-31"),
            "category",
        )
        (report,), (unknown_report,) = reports["category1"], reports["toys"]
        examples = group_rows(
            query(odd_dir, EXAMPLES_SQL.format(days=10, stride=1)), "category"
        )
        input_rows = examples["category1"]
        assert (report["status"], unknown_report["status"]) == ("ok", "no_label_column")
        assert report["missing_days"] == [october(day) for day in (23, 25, 26, 27, 30)]
        assert report["rows_read"] == len(input_rows)
        assert report["unusable_labels"] == len(input_rows) - len(
            filter_valid_labels(input_rows)
        )

    def test_empty_window_is_reported_and_writes_no_sets(
        self, spark, odd_dir, tmp_path
    ):
        result = build_training_sets(
            spark, odd_dir, Lookback("2019-01-01"), output=str(tmp_path)
        )
        assert result.isEmpty() and not (tmp_path / "sets").exists()
        assert column(read_stored_rows(tmp_path / "window_reports"), "status") == [
            "empty",
            "empty",
        ]


class TestStridedSets:
    def test_rows_sampling_fractions_and_split_proportions(self, spark, data_dir):
        rows = to_records(build_strided_training_sets(spark, data_dir))
        examples = query(data_dir, EXAMPLES_SQL.format(days=28, stride=3))
        assert_same_rows(
            select_fields(rows, "grass_date", *EXAMPLE_COLUMNS),
            filter_valid_labels(examples),
        )
        daily_examples = group_rows(examples, "category", "grass_date")
        for (category, _), group in group_rows(rows, "category", "grass_date").items():
            latest_labels = column(daily_examples[category, october(31)], "label")
            fraction = min(1, 2 * latest_labels.count(1) / len(latest_labels))
            assert set(column(group, "fraction")) == {fraction}
            assert_split_shares(group, fraction)

    def test_duplicates_are_sampled_independently_and_deterministically(
        self, spark, tmp_path
    ):
        duplicates = [
            make_snapshot(28, user_id=1, label_category1=label) for label in (0, 1)
        ] * 2000
        data_dir = write_tables(tmp_path, {"profile_snapshots": duplicates})
        first, second = (
            to_records(build_strided_training_sets(spark, data_dir)) for _ in range(2)
        )
        assert_same_rows(second, first)
        # The starting day has no data, so negatives are kept only in the test split.
        assert_split_shares(first, fraction=0)


class TestGivenRatio:
    def test_rows_and_split_proportions(self, spark, data_dir):
        rows = to_records(downsample_split_given_ratio(spark, data_dir))
        expected = query(data_dir, "FROM labeled_examples")
        assert_same_rows(select_fields(rows, "user_id", "label", "feature1"), expected)
        assert all(
            (row["split"] == "rejected") == (row["label"] not in (0, 1)) for row in rows
        )
        for group in [
            filter_valid_labels(rows),
            *group_rows(filter_valid_labels(rows), "user_id").values(),
        ]:
            assert_split_shares(group, fraction=0.4)
        assert_same_rows(
            to_records(downsample_split_given_ratio(spark, data_dir)), rows
        )

    def test_train_has_target_class_ratio_and_test_keeps_original_ratio(self, spark):
        examples = spark.range(30_000).selectExpr(
            "'u' AS user_id", "int(id % 6 = 0) AS label"
        )
        splits = to_training_sets(split_with_ratio(examples, pn_ratio_given=0.2))
        assert [df.columns for df in splits] == [examples.columns] * 3
        train_counts, test_counts = (
            dict(df.groupBy("label").count().collect()) for df in splits[::2]
        )
        assert train_counts[0] / train_counts[1] == pytest.approx(2, rel=0.1)
        assert test_counts[0] / test_counts[1] == pytest.approx(5, rel=0.25)

    @pytest.mark.parametrize("ratio", [-0.1, NAN])
    def test_rejects_invalid_ratios(self, spark, ratio):
        with pytest.raises(ValueError, match="class ratio"):
            split_with_ratio(create_local_table(spark, [], "label int"), ratio)


def test_stored_window_advances_incrementally(spark, odd_dir, tmp_path):
    run = TrainingRun(features=TEXT_FEATURES)
    output = f"{tmp_path}/window"
    advance_training_window(spark, odd_dir, run.starting_on(october(29)), output=output)
    new_rows = query(odd_dir, "FROM profile_snapshots WHERE grass_date > '2020-10-29'")
    incremental_dir = write_tables(tmp_path / "new", {"profile_snapshots": new_rows})
    result = advance_training_window(spark, incremental_dir, run, output=output)
    assert_same_rows(
        to_records(result),
        query(odd_dir, load_sql_statements()["advance_training_window"]),
    )

    mtimes_before = get_file_mtimes(output)
    advance_training_window(spark, incremental_dir, run, output=output)
    assert get_file_mtimes(output) == mtimes_before


def test_class_counts_by_dedup_mode_over_multi_month_window(spark, tmp_path):
    day_offsets = [0, 0, 1, 61, 62, 63, 64, 124, 199]
    rows = [
        make_snapshot(31 - offset, user_id=None, label_category1=1)
        for offset in day_offsets
    ]
    data_dir = write_tables(tmp_path, {"profile_snapshots": rows})
    lookback = Lookback(length=200)
    window_df = read_window(spark, data_dir, lookback, "TW")
    counts = count_classes_by_dedup_mode(
        window_df, lookback, ["category1"], TEXT_FEATURES
    )
    assert dict(counts.select("dedup", "positives").collect()) == dict(
        none=9, per_day=8, window=1
    )
