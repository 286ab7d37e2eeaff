"""Tests for snapshot storage, the catalog, versioned tables, the task ledger and scratch space."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from buyerlens.jobs import JOBS
from buyerlens.plans.snapshots.loading import catalog_snapshot_table, load_day
from buyerlens.sources.ledger import Ledger, TaskRecord
from buyerlens.sources.models import model_folder
from buyerlens.sources.snapshots import SnapshotStore, read_days, read_snapshots
from buyerlens.sources.tables import create_local_table
from buyerlens.sources.versioned import VersionedTable
from buyerlens.sources.workspace import (
    Scratch,
    checkpoint,
    new_workspace,
    ensure_checkpoint_dir,
    stage,
)
from buyerlens.statements import load_sql_statements
from buyerlens.threads import run_in_parallel
from tests.odd_tables import october
from tests.support import assert_same_rows, get_file_mtimes, query, to_records


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory):
    return SnapshotStore.create(
        read_snapshots(spark, odd_dir), str(tmp_path_factory.mktemp("s"))
    )


class TestSnapshotFolders:
    def test_round_trip_preserves_edge_case_regions(self, spark, store, odd_dir):
        expected = query(odd_dir, "FROM profile_snapshots")
        assert_same_rows(to_records(read_snapshots(spark, store.root)), expected)

    def test_reads_only_requested_partitions_and_logs_missing_days(
        self, spark, store, caplog
    ):
        df = read_days(spark, store.root, [october(31), october(30), october(29)], "TW")
        partition_dirs = {Path(file).parent.name for file in df.inputFiles()}
        assert partition_dirs == {"grass_date=2020-10-31", "grass_date=2020-10-29"}
        assert "No snapshot for TW on 2020-10-30" in caplog.text

    def test_errors_name_missing_partition_or_columns(self, store):
        with pytest.raises(
            FileNotFoundError, match="grass_region=SG/grass_date=2020-10-31"
        ):
            load_day(store, "SG", october(31), "category1", ["gender"])
        with pytest.raises(ValueError, match="label_category9, shoe_size"):
            load_day(store, "TW", october(31), "category9", ["shoe_size"])

    def test_category_added_in_one_region_is_null_elsewhere(self, spark, tmp_path):
        schema = "grass_region string, grass_date date, user_id long"
        old_rows = [("TW", october(1), 1), ("VN", october(9), 2)]
        SnapshotStore.create(create_local_table(spark, old_rows, schema), str(tmp_path))
        new_df = create_local_table(
            spark, [("TW", october(2), 3, 1)], f"{schema}, label_toys int"
        )
        SnapshotStore.create(new_df, str(tmp_path))
        labels_df = read_snapshots(spark, str(tmp_path)).select("user_id", "label_toys")
        assert dict(labels_df.collect()) == {1: None, 2: None, 3: 1}

    @pytest.mark.parametrize(
        "name",
        [
            "load_daily_snapshot",
            "class_ratio_report",
            "window_day_audit",
            "window_ratio_backfill",
            "user_level_split",
            "advance_training_window",
        ],
    )
    def test_jobs_match_sql_on_partitioned_store(self, spark, store, odd_dir, name):
        mtimes_before = get_file_mtimes(store.root)
        expected = query(odd_dir, load_sql_statements()[name])
        assert_same_rows(to_records(JOBS[name](spark, store.root)), expected)
        assert get_file_mtimes(store.root) == mtimes_before


def test_publishing_to_catalog_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        to_records(catalog_snapshot_table(spark, odd_dir, "shop", output=str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(second, first)
    assert spark.catalog.currentDatabase() == "default"
    columns = spark.catalog.listColumns("shop.daily_profiles")
    assert [col.name for col in columns if col.isPartition] == [
        "grass_region",
        "grass_date",
    ]


class TestVersionedTable:
    COLUMNS = "part string, key int, n long"

    def rows(self, spark, *rows):
        return create_local_table(spark, rows, self.COLUMNS)

    def test_partially_written_version_is_ignored_then_overwritten(
        self, spark, tmp_path
    ):
        table = VersionedTable(spark, str(tmp_path), self.COLUMNS)
        table.replace(self.rows(spark, ("a", 1, 1)), 1)
        self.rows(spark, ("half", 9, 9)).write.parquet(f"{tmp_path}/version=2")
        assert (table.last_version(), table.read().collect()) == (1, [("a", 1, 1)])
        table.replace(table.read().withColumn("n", F.col("n") + 5), 2)
        assert table.read().collect() == [("a", 1, 6)]

    def test_update_rewrites_only_affected_partitions_and_is_idempotent(
        self, spark, tmp_path
    ):
        table = VersionedTable(spark, str(tmp_path), self.COLUMNS, partition="part")
        table.replace(self.rows(spark, ("", 1, 1), ("a/b", 1, 1)), 0)
        for version in (1, 1, 2, 3, 3):
            table.replace(
                table.read().where("part = ''").withColumn("n", F.col("n") + 10),
                version,
            )
        assert table.read(only=table.partitions_of(3)).collect() == [("", 1, 31)]
        assert sorted(table.read(before=3).collect()) == [("", 1, 21), ("a/b", 1, 1)]
        assert sorted(table.read().collect()) == [("", 1, 31), ("a/b", 1, 1)]
        assert {path.name for path in tmp_path.iterdir()} == {
            f"version={n}" for n in (0, 2, 3)
        }

    def test_upsert_matches_null_keys(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.COLUMNS)
        table.replace(self.rows(spark, ("a", None, 7), ("a", 1, 7)), 0)
        table.upsert(
            self.rows(spark, ("a", None, None), ("b", 1, 2)), 1, ["part", "key"]
        )
        assert set(table.read().collect()) == {
            ("a", None, None),
            ("a", 1, 7),
            ("b", 1, 2),
        }

    def test_retains_versions_from_previous_run(self, spark, tmp_path):
        VersionedTable(spark, str(tmp_path), self.COLUMNS).replace(self.rows(spark), 0)
        restarted = VersionedTable(spark, str(tmp_path), self.COLUMNS)
        for version in (1, 2, 3):
            restarted.replace(self.rows(spark), version)
        assert restarted.superseded_folders() == [f"{tmp_path}/version=0"]
        assert {path.name for path in tmp_path.iterdir()} == {
            f"version={n}" for n in (0, 2, 3)
        }


def test_ledger_keeps_first_attempt_number_and_latest_result(spark, tmp_path):
    Ledger(spark, str(tmp_path)).record(
        TaskRecord(october(1), "a/b", "failed", "x", 1.0, 0, None)
    )
    restarted = Ledger(spark, str(tmp_path))
    restarted.record(TaskRecord(october(1), "a/b", "trained", None, 2.0, 9, 0.7))
    assert (restarted.attempt, restarted.history().count()) == (2, 2)
    assert restarted.tasks().collect() == [
        (october(1), "a/b", 1, "trained", None, 2.0, 9, 0.7)
    ]


def test_unsafe_names_map_to_distinct_model_dirs_under_output():
    names = ["..", "../..", "/", "", ".", "%", "_hidden", "a/b", "a%2Fb"]
    model_dirs = {Path(model_folder("/out", name)).resolve() for name in names}
    assert len(model_dirs) == len(names)
    assert {model_dir.parent.parent for model_dir in model_dirs} == {
        Path("/out/models")
    }


class TestScratch:
    def test_scope_cleans_up_only_its_own_data(self, spark, new_scratch):
        existing_df = stage(spark.range(1))
        with Scratch(spark) as outer:
            with Scratch(spark) as inner:
                dfs = run_in_parallel(
                    spark, lambda save: save(spark.range(3)), [stage, checkpoint]
                )
                assert len(new_scratch()) > 2
                retained_df = inner.keep(dfs[stage].union(dfs[checkpoint]))
            assert len(new_scratch()) == 2
            result_df = outer.keep(retained_df)
        assert (existing_df.count(), result_df.count(), len(new_scratch())) == (1, 6, 2)

    def test_scope_cleans_up_on_exception(self, spark, new_scratch):
        with pytest.raises(ZeroDivisionError), Scratch(spark):
            stage(spark.range(1)).count() / 0
        assert not new_scratch()


class TestSharedFolder:
    def cluster_session(self, checkpoint_dir):
        """Return a mock YARN session configured with the given checkpoint directory."""
        session = Mock()
        session.conf.get.return_value = checkpoint_dir
        session.sparkContext.master = "yarn"
        session.sparkContext.getCheckpointDir.return_value = None
        return session

    def test_uses_configured_checkpoint_dir(self):
        session = self.cluster_session("hdfs:///shared/")
        assert new_workspace(session, "stage").startswith("hdfs:///shared/stage-")

    def test_cluster_does_not_fall_back_to_local_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            ensure_checkpoint_dir(self.cluster_session(None))
