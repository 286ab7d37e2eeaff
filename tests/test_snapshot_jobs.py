"""Tests for the output written by the snapshot jobs."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from buyerlens.operators import copies
from buyerlens.operators.deliveries import mark_as_original
from buyerlens.operators.unions import union_sources
from buyerlens.plans.snapshots.events import snapshots_from_events
from buyerlens.plans.snapshots.loading import union_snapshot_sources
from buyerlens.plans.snapshots.upkeep import (
    apply_deliveries,
    check_snapshot_columns,
    validate_snapshots,
    with_verdicts,
)
from buyerlens.sources.snapshots import SnapshotStore, read_snapshots
from buyerlens.sources.tables import read_table, create_local_table
from tests.odd_tables import SNAPSHOT_SCHEMA, october, make_snapshot, write_tables
from tests.support import (
    assert_same_rows,
    column,
    get_file_mtimes,
    group_rows,
    select_fields,
    query,
    to_records,
    read_stored_rows,
)


def test_clean_and_quarantined_rows_reconcile_with_input(spark, odd_dir, tmp_path):
    validate_snapshots(spark, odd_dir, output=str(tmp_path))
    clean, quarantined = (
        to_records(read_snapshots(spark, f"{tmp_path}/checked/zone={zone}"))
        for zone in ("clean", "quarantine")
    )
    assert_same_rows(
        select_fields(clean + quarantined, *SNAPSHOT_SCHEMA),
        query(odd_dir, "FROM profile_snapshots"),
    )
    valid_predicate = "user_id IS NOT NULL AND label_category1 IN (0, 1) AND label_category2 IN (0, 1)"
    expected = query(
        odd_dir, f"SELECT DISTINCT * FROM profile_snapshots WHERE {valid_predicate}"
    )
    assert_same_rows(select_fields(clean, *SNAPSHOT_SCHEMA), expected)
    assert set(column(quarantined, "verdict")) == {"no_user", "bad_label", "repeat"}


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, odd_dir):
    snapshots_df = read_snapshots(spark, odd_dir)
    with pytest.raises(ValueError, match="gender, label_toys"):
        check_snapshot_columns(snapshots_df.drop("gender"), ["toys"])
    with pytest.raises(TypeError, match="spend_30d:string"):
        check_snapshot_columns(
            snapshots_df.withColumn("spend_30d", lit("much")), ["category5"]
        )


class TestRedelivery:
    @pytest.fixture
    def data_dir(self, tmp_path):
        original_rows = [
            make_snapshot(day, user_id=user_id)
            for day in (1, 2)
            for user_id in (1, 2, 3)
        ]
        late_rows = [(2, 1, 10), (2, 1, 11), (2, 2, 20), (2, 2, 20), (3, 1, 30)]
        late_rows = [
            make_snapshot(day, delivery_no=delivery_no, user_id=user_id)
            for day, delivery_no, user_id in late_rows
        ]
        return write_tables(
            tmp_path, {"profile_snapshots": original_rows, "late_snapshots": late_rows}
        )

    @pytest.fixture
    def store(self, spark, data_dir):
        return SnapshotStore.create(
            mark_as_original(read_snapshots(spark, data_dir)), f"{data_dir}/s"
        )

    def assert_final(self, store):
        rows_by_day = group_rows(to_records(store.read_all()), "grass_date")
        users_by_day = {
            day.day: sorted(column(rows, "user_id"))
            for day, rows in rows_by_day.items()
        }
        assert users_by_day == {1: [1, 2, 3], 2: [20, 20], 3: [30]}

    @pytest.mark.parametrize("order", [(1, 2), (2, 1, 1)])
    def test_final_state_is_independent_of_delivery_order(
        self, spark, data_dir, store, order
    ):
        mtimes_before = get_file_mtimes(store.folder("TW", october(1)))
        late_df = read_table(spark, data_dir, "late_snapshots")
        for delivery_no in order:
            apply_deliveries(store, late_df.where(col("delivery_no") == delivery_no))
        self.assert_final(store)
        assert get_file_mtimes(store.folder("TW", october(1))) == mtimes_before

    def test_rerun_repairs_incomplete_partition(self, spark, data_dir, store):
        late_df = read_table(spark, data_dir, "late_snapshots")
        store.replace_days(late_df.where("delivery_no = 2").distinct())
        apply_deliveries(store, late_df)
        self.assert_final(store)


class TestUnion:
    def test_uses_schema_of_first_source(self, spark):
        first_df = create_local_table(spark, [(1, 2)], "a int, b int")
        second_df = create_local_table(spark, [(9, 4, 3)], "extra int, b int, a int")
        assert sorted(union_sources([first_df, second_df, first_df]).collect()) == [
            (1, 2),
            (1, 2),
            (3, 4),
        ]
        with pytest.raises(ValueError, match="source 2 lacks the columns extra"):
            union_sources([second_df, first_df])
        with pytest.raises(ValueError, match="no sources"):
            union_sources([])

    def test_each_user_is_written_to_one_partition(self, spark, odd_dir, tmp_path):
        union_snapshot_sources(spark, odd_dir, output=str(tmp_path))
        rows = read_stored_rows(tmp_path / "united")
        assert len(group_rows(rows, "user_id", "user_bucket")) == len(
            group_rows(rows, "user_id")
        )
        assert len(group_rows(rows, "user_bucket")) > 1


def test_event_snapshots_overwrite_only_reprocessed_days(spark, tmp_path):
    def write_snapshots(name, *visits):
        events = [
            dict(user_id=user_id, ts=datetime(2020, 10, day, 23))
            for day, user_id in visits
        ]
        data_dir = write_tables(tmp_path / name, {"events": events})
        return snapshots_from_events(spark, data_dir, f"{tmp_path}/snapshots")

    write_snapshots("first", (1, 7), (2, 7))
    snapshots_df = write_snapshots("second", (2, 8)).select("ds", "user_id")
    assert sorted(snapshots_df.collect()) == [(october(1), 7), (october(2), 8)]


def test_validation_runs_full_row_comparison_only_on_duplicates(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_snapshot(1, user_id=user_id, label_category1=0)
        for user_id in [*range(500), 7, 7]
    ]
    snapshots_df = read_snapshots(
        spark, write_tables(tmp_path, {"profile_snapshots": rows})
    )
    monkeypatch.setattr(
        copies, "number_copies", number_copies_spy := Mock(wraps=copies.number_copies)
    )
    verdict_counts_df = (
        with_verdicts(snapshots_df, ["category1"]).groupBy("verdict").count()
    )
    assert dict(verdict_counts_df.collect()) == {"clean": 500, "repeat": 2}
    assert number_copies_spy.call_args.args[0].count() == 3
