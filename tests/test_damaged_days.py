"""Tests for schema evolution and corrupt snapshot partitions. All corruption is simulated."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from buyerlens import Boosting, Lookback
from buyerlens.plans.balance.reports import class_ratio_report
from buyerlens.plans.snapshots.loading import labels_to_long, load_daily_snapshot
from buyerlens.plans.snapshots.repair import (
    recover_damaged_window,
    unify_snapshot_history,
)
from buyerlens.plans.training.daily import train_category_models
from buyerlens.plans.training_sets.builders import build_strided_training_sets
from buyerlens.sources.snapshots import read_snapshots
from tests.odd_tables import october, make_shopper_snapshots
from tests.support import (
    column,
    get_file_mtimes,
    group_rows,
    select_fields,
    to_records,
    read_stored_rows,
)


def write_day(
    root: Path, day: int, rows: list[dict] | pa.Table, region: str = "TW"
) -> Path:
    partition_dir = root / f"grass_region={region}" / f"grass_date={october(day)}"
    partition_dir.mkdir(parents=True)
    table = rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows)
    pq.write_table(table, partition_dir / "part-0.parquet")
    return partition_dir / "part-0.parquet"


def add_truncated_copy(path: Path) -> None:
    path.with_name("part-cut.parquet").write_bytes(
        path.read_bytes()[: path.stat().st_size // 2]
    )


def add_corrupt_parquet_copy(path: Path, column_name: str) -> None:
    chunk = (
        pq.read_metadata(path)
        .row_group(0)
        .column(pq.read_schema(path).names.index(column_name))
    )
    content = bytearray(path.read_bytes())
    start = chunk.dictionary_page_offset
    content[start : start + chunk.total_compressed_size] = bytes(
        chunk.total_compressed_size
    )
    path.with_name("part-zeroed.parquet").write_bytes(content)


def make_user_row(user_id: int, **overrides) -> dict:
    return dict(user_id=user_id, age_range="65+", gender="male") | overrides


def collect_class_counts(
    spark, root: Path, days: list[int], category: str
) -> list[tuple]:
    report_df = class_ratio_report(
        spark, str(root), list(map(october, days)), [category]
    )
    return (
        report_df.sort("starting_day")
        .select("status", "positives", "negatives")
        .collect()
    )


def test_label_dropped_from_latest_partition_is_readable_in_earlier_ones(
    spark, tmp_path
):
    write_day(
        tmp_path,
        31,
        [
            make_user_row(1, label_old=1, label_new=0),
            make_user_row(2, label_old=0, label_new=0),
        ],
    )
    write_day(tmp_path, 35, [make_user_row(1, label_new=1)])
    assert collect_class_counts(spark, tmp_path, [31], "old") == [("ok", 1, 1)]
    expected_counts = [("no_data", 0, 0), ("ok", 1, 1), ("error", 0, 0)]
    assert collect_class_counts(spark, tmp_path, [30, 31, 35], "old") == expected_counts
    assert load_daily_snapshot(spark, str(tmp_path), category="old").count() == 2
    rows_by_category = group_rows(
        to_records(labels_to_long(spark, str(tmp_path))), "category"
    )
    assert (
        sorted(column(rows_by_category["old"], "label"), key=str) == [0, 1, None]
        and len(rows_by_category["new"]) == 3
    )


def test_label_is_parsed_using_each_partitions_data_type(spark, tmp_path):
    for day, label in {31: 1, 28: " +1", 25: 1.7, 22: True, 19: "1.0"}.items():
        write_day(tmp_path, day, [make_user_row(day, label_category1=label)])
    training_df = build_strided_training_sets(
        spark, str(tmp_path), categories=["category1"]
    )
    assert dict(training_df.select("user_id", "label").collect()) == {
        31: 1,
        28: 1,
        25: 1,
        22: 1,
    }


def test_corrupt_file_affects_only_reads_of_its_partition(spark, tmp_path):
    write_day(tmp_path, 31, [make_user_row(1, label_toys=1)])
    for region in ("TW", "VN"):
        add_truncated_copy(
            write_day(tmp_path, 35, [make_user_row(1, label_toys=1)], region)
        )
    assert collect_class_counts(spark, tmp_path, [31, 35], "toys") == [
        ("ok", 1, 0),
        ("error", 0, 0),
    ]
    assert collect_class_counts(spark, tmp_path, [2], "toys") == [("no_data", 0, 0)]
    assert load_daily_snapshot(spark, str(tmp_path), category="toys").count() == 1
    with pytest.raises(OSError, match="part-cut.parquet"):
        read_snapshots(spark, str(tmp_path))


def test_training_skips_and_reports_entire_damaged_partitions(spark, tmp_path):
    root = tmp_path / "snapshots"
    output = f"{tmp_path}/output"
    columns = "user_id", "gender", "visits_30d", "label_category1"
    files_by_day = {
        day: write_day(
            root, day, select_fields(make_shopper_snapshots([day], seed=day), *columns)
        )
        for day in (28, 29, 31)
    }
    add_truncated_copy(files_by_day[28])
    add_corrupt_parquet_copy(files_by_day[29], "visits_30d")
    write_day(
        root,
        30,
        select_fields(
            make_shopper_snapshots([30]), "user_id", "gender", "label_category1"
        ),
    )

    options = dict(
        features=["gender", "visits_30d"], boosting=Boosting(2, 2, min_instances=5)
    )
    train_category_models(
        spark, str(root), categories=["category1"], output=output, **options
    )
    (report,), (task,) = read_stored_rows(f"{output}/window_reports"), read_stored_rows(
        f"{output}/ledger"
    )
    assert (task["status"], task["n_examples"], report["rows_read"]) == (
        "trained",
        150,
        150,
    )
    expected_errors = {
        28: "part-cut.parquet",
        29: "part-zeroed.parquet",
        30: "lack visits_30d",
    }
    for skipped_day, (day, error) in zip(
        report["skipped_days"], expected_errors.items(), strict=True
    ):
        assert (
            skipped_day["grass_date"] == october(day) and error in skipped_day["error"]
        )


def test_window_recovery_reports_every_day_and_category(spark, tmp_path):
    root = tmp_path / "snapshots"
    labels = dict(label_a=1, label_b=0)
    write_day(
        root,
        1,
        [
            make_user_row(1, **labels),
            make_user_row(1, **labels),
            make_user_row(2, label_a=0, label_b=2),
        ],
    )
    add_corrupt_parquet_copy(write_day(root, 2, [make_user_row(3, **labels)]), "gender")
    write_day(root, 3, pa.Table.from_pylist([make_user_row(4, **labels)])[:0])
    write_day(root, 5, [make_user_row(1, label_b=0)])

    output = f"{tmp_path}/output"
    lookback = Lookback(october(5), 5)
    report_df = recover_damaged_window(
        spark, str(root), lookback, ["a", "b"], output=output
    )
    skipped_days = [("unreadable", 0, 0, 0), ("empty", 0, 0, 0), ("missing", 0, 0, 0)]
    assert [row[2:] for row in report_df.sort("category", "grass_date").collect()] == [
        *[("loaded", 3, 1, 1), *skipped_days, ("bad_columns", 0, 0, 0)],
        *[("loaded", 3, 0, 0), *skipped_days, ("loaded", 1, 0, 1)],
    ]
    assert len(read_stored_rows(f"{output}/examples")) == 3
    assert [
        bool(day["error"]) for day in read_stored_rows(f"{output}/skipped_days")
    ] == [True] * 7


def test_unified_history_preserves_all_columns(spark, tmp_path):
    root = tmp_path / "snapshots"
    output = f"{tmp_path}/output"
    int32_visits = pa.array([7], pa.int32())
    write_day(
        root, 1, pa.table(dict(label_old=["+1"], visits=int32_visits, user_id=[1]))
    )
    write_day(
        root, 2, [dict(user_id=2, visits=2**40, label_new=True)] * 2, region="a%2Fb"
    )
    mtimes_before = get_file_mtimes(root)

    unified_df = unify_snapshot_history(spark, str(root), output).sort("user_id")
    actual_df = unified_df.select(
        "grass_region", "visits", "label_old", "label_new", "absent_columns"
    )
    older_row = ("TW", 7, 1, None, "label_new")
    newer_row = ("a/b", 2**40, None, 1, "label_old")
    assert actual_df.collect() == [older_row, newer_row, newer_row]
    column_history = group_rows(
        read_stored_rows(f"{output}/column_history"), "column_name"
    )
    assert sorted(column(column_history["visits"], "stored_type")) == ["bigint", "int"]
    assert column(column_history["label_old"], "grass_date") == [october(1)]
    assert get_file_mtimes(root) == mtimes_before


def test_repair_jobs_handle_empty_tables(spark, empty_dir):
    assert (
        column(to_records(recover_damaged_window(spark, empty_dir)), "status")
        == ["missing"] * 20
    )
    assert unify_snapshot_history(spark, empty_dir).count() == 0
