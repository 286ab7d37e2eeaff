"""Streaming tests for crash recovery, out-of-order arrival and small batches of late data."""

import uuid
from dataclasses import replace
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from buyerlens import Boosting, Lookback, TrainingRun
from buyerlens.jobs import JOBS
from buyerlens.settings import TRAIN_ONLY
from buyerlens.sources import workspace
from buyerlens.statements import load_sql_statements
from buyerlens.streaming.current_profiles import profile_writer, read_profiles
from buyerlens.streaming.ingest import ingest_writers, stream_snapshot_ingest
from buyerlens.streaming.landing import process_available_files, read_landing_stream
from buyerlens.streaming.replay import REPLAY_BATCHES, Feed, replay
from buyerlens.streaming.retraining import decision_table, retraining_writer
from buyerlens.streaming.scoring import confusion_table, outcome_writer
from tests.odd_tables import SCHEMAS, october, make_shopper_snapshots, make_snapshot
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    group_rows,
    query,
    to_records,
    read_stored_rows,
)

ONE_DAY_RUN = TrainingRun(
    Lookback(length=1),
    categories=["category1"],
    sampling=TRAIN_ONLY,
    boosting=Boosting(max_iter=2, max_depth=2, min_instances=5),
)


class LandingZone:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, path: Path, schema: pa.Schema | dict) -> None:
        self.folder, self.schema = path, pa.schema(schema)
        path.mkdir()
        spark_schema = from_arrow_schema(self.schema, prefer_timestamp_ntz=True)
        self.stream = read_landing_stream(spark, str(path), spark_schema)

    def land(self, rows: list[dict]) -> None:
        temp_file = self.folder / "_writing"
        pq.write_table(pa.Table.from_pylist(rows, self.schema), temp_file)
        temp_file.rename(self.folder / f"{uuid.uuid4().hex}.parquet")


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash after the batch was written."""
    for commits_dir in output_dir.glob("progress/**/commits"):
        batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            *commits_dir.glob(f"{batch_id}*"),
            *commits_dir.glob(f".{batch_id}.*"),
        ]:
            path.unlink()


@pytest.mark.parametrize(
    "name", [name for name in load_sql_statements() if name.startswith("stream")]
)
def test_matches_sql_with_reversed_arrival_and_reprocessed_batches(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    def replay_reversed_with_crashes(job, output, *feeds):
        tables = [
            feed.table.sort(feed.arrived_at, ascending=False).toArrow()
            for feed in feeds
        ]
        landings = [
            LandingZone(spark, tmp_path / str(i), source.schema)
            for i, source in enumerate(tables)
        ]
        # Mix large and small batches, and process one of each twice.
        for start, end in pairwise([0, 70, 72, 73, 99, 100]):
            for landing, table in zip(landings, tables):
                landing.land(
                    table[
                        len(table) * start // 100 : len(table) * end // 100
                    ].to_pylist()
                )
            process_available_files(
                job(*[landing.stream for landing in landings], output)
            )
            if end in (73, 99):
                delete_last_commit(Path(output))

    monkeypatch.setattr(f"{JOBS[name].__module__}.replay", replay_reversed_with_crashes)
    result_df = JOBS[name](spark, odd_dir, output=f"{tmp_path}/output")
    assert_same_rows(to_records(result_df), query(odd_dir, load_sql_statements()[name]))


def test_replay_runs_multiple_batches_and_is_idempotent(spark, odd_dir, tmp_path):
    first_count, second_count = (
        stream_snapshot_ingest(spark, odd_dir, output=str(tmp_path)).count()
        for _ in range(2)
    )
    assert first_count == second_count > 0
    assert len(list(tmp_path.glob("progress/examples/commits/[0-9]"))) == REPLAY_BATCHES


def test_replay_batches_all_rows_in_arrival_order_without_sorting(spark, tmp_path):
    source_df = spark.range(800).selectExpr(
        "id", "date '2020-10-01' + int(id % 8) AS loaded_at"
    )
    replay(lambda _stream, _output: [], str(tmp_path), Feed(source_df, "loaded_at"))
    for batch_id in range(REPLAY_BATCHES):
        batch_df = spark.read.parquet(f"{tmp_path}/feeds/0/landing/{batch_id}")
        assert_same_rows(
            to_records(batch_df),
            to_records(source_df.where(f"id % 8 div 2 = {batch_id}")),
        )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(30)
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    write_plans = [plan for plan in plans if f"{tmp_path}/feeds/0/waiting" in plan]
    assert write_plans and not any("Sort" in plan for plan in write_plans)


def test_ingest_quarantines_each_invalid_label(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing", SCHEMAS["profile_snapshots"])
    landing.land(
        [
            make_snapshot(1, user_id=7, label_category1=1, label_category2=2),
            make_snapshot(2),
        ]
    )
    process_available_files(ingest_writers(landing.stream, str(tmp_path)))
    examples, quarantined = (
        spark.read.parquet(f"{tmp_path}/{name}").select("category", "label").collect()
        for name in ("examples", "quarantine")
    )
    assert examples == [("category1", 1)]
    assert set(quarantined) == {
        ("category2", 2),
        ("category1", None),
        ("category2", None),
    }
    assert set(read_stored_rows(tmp_path / "quarantine")[0]) > set(landing.schema.names)


def test_small_profile_batches_do_not_rewrite_base_table(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing", SCHEMAS["profile_snapshots"])
    writer = profile_writer(landing.stream, str(tmp_path))

    def ingest_and_get_days(rows):
        landing.land(rows)
        process_available_files(writer)
        profiles = (
            read_profiles(landing.stream, str(tmp_path)).sort("user_id").collect()
        )
        return [profile.grass_date.day for profile in profiles]

    assert (
        ingest_and_get_days([make_snapshot(5, user_id=user) for user in range(100)])
        == [5] * 100
    )
    base_mtimes = get_file_mtimes(tmp_path / "profiles/settled")
    assert (
        ingest_and_get_days([make_snapshot(9, user_id=0), make_snapshot(1, user_id=1)])
        == [9] + [5] * 99
    )
    assert ingest_and_get_days([make_snapshot(6, user_id=1)]) == [9, 6] + [5] * 98
    assert get_file_mtimes(tmp_path / "profiles/settled") == base_mtimes
    assert (
        ingest_and_get_days([make_snapshot(7, user_id=user) for user in range(100)])
        == [9] + [7] * 99
    )
    assert get_file_mtimes(tmp_path / "profiles/settled") != base_mtimes


def test_large_batch_compaction_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("buyerlens.streaming.state.ROWS_PER_TASK", 100)
    landing = LandingZone(spark, tmp_path / "landing", SCHEMAS["profile_snapshots"])
    for day, n_users in ((6, 300), (5, 600)):
        landing.land([make_snapshot(day, user_id=user) for user in range(n_users)])
        process_available_files(profile_writer(landing.stream, str(tmp_path)))
    daily_counts_df = (
        read_profiles(landing.stream, str(tmp_path)).groupBy("grass_date").count()
    )
    assert dict(daily_counts_df.collect()) == {october(5): 300, october(6): 300}
    parquet_files = (tmp_path / "profiles/settled").rglob("*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in parquet_files) < 150


def test_late_label_updates_confusion_matrix(spark, tmp_path):
    scores = LandingZone(spark, tmp_path / "scores", SCHEMAS["served_scores"])
    labels = LandingZone(spark, tmp_path / "labels", SCHEMAS["profile_snapshots"])
    writer = outcome_writer(scores.stream, labels.stream, str(tmp_path))

    def ingest_and_get_counts(landing, row):
        landing.land([row])
        process_available_files(writer)
        return [
            daily_row[2:]
            for daily_row in confusion_table(spark, str(tmp_path)).read().collect()
        ]

    score_key = dict(user_id=1, category="category1", score_day=october(1))
    assert (
        ingest_and_get_counts(labels, make_snapshot(1, user_id=1, label_category1=0))
        == []
    )
    assert ingest_and_get_counts(scores, score_key | dict(probability=0.9)) == [
        (0, 1, 0, 0)
    ]
    assert ingest_and_get_counts(
        labels, make_snapshot(1, user_id=1, label_category1=1)
    ) == [(1, 0, 0, 0)]


def test_stream_cleans_up_scratch_after_each_batch(spark, tmp_path, new_scratch):
    scores = LandingZone(spark, tmp_path / "scores", SCHEMAS["served_scores"])
    labels = LandingZone(spark, tmp_path / "labels", SCHEMAS["profile_snapshots"])
    writer = outcome_writer(scores.stream, labels.stream, str(tmp_path))
    for n_users in (300, *[1] * 9):
        labels.land(make_shopper_snapshots([1], n_users))
        process_available_files(writer)
        assert not new_scratch()


class TestRetraining:
    def contrary(self, day: int, **overrides) -> list[dict]:
        rows = make_shopper_snapshots([day], **overrides)
        return [row | {"label_category1": 1 - row["label_category1"]} for row in rows]

    def decisions(
        self, spark, output_dir: Path, batches: list[list[dict]], crash_after=None
    ) -> list:
        output_dir.mkdir(exist_ok=True)
        landing = LandingZone(spark, output_dir / "landing", SCHEMAS["late_snapshots"])
        for batch_id, rows in enumerate(batches):
            landing.land(rows)
            process_available_files(
                retraining_writer(
                    landing.stream, str(output_dir), ONE_DAY_RUN, days_open=1
                )
            )
            if batch_id == crash_after:
                delete_last_commit(output_dir)
        return (
            decision_table(spark, str(output_dir))
            .read()
            .sort("closed_on", "judged_day")
            .collect()
        )

    def test_promotes_only_better_models_regardless_of_batch_boundaries(
        self, spark, tmp_path
    ):
        # Concept drift starts on day 4; a second delivery corrects that day's labels.
        corrected = make_shopper_snapshots([4], users=900) + self.contrary(
            4, delivery_no=1
        )
        batches = [
            make_shopper_snapshots([1]),
            make_shopper_snapshots([2]),
            make_shopper_snapshots([3]),
            corrected,
            *map(self.contrary, (5, 6)),
        ]
        daily_decisions = self.decisions(
            spark, tmp_path / "daily", batches, crash_after=2
        )
        single_batch_decisions = self.decisions(
            spark, tmp_path / "at_once", [sum(batches, [])]
        )
        assert daily_decisions == single_batch_decisions
        assert [row.judged_day.day for row in daily_decisions] == [1, 2, 3, 4, 5]
        assert [row.model_day.day for row in daily_decisions if row.promoted] == [1, 4]
        for batching in ("daily", "at_once"):
            scores = group_rows(
                read_stored_rows(tmp_path / batching / "scores"),
                "grass_date",
                "model_day",
            )
            score_counts = {
                (day.day, model_day.day): len(rows)
                for (day, model_day), rows in scores.items()
            }
            assert score_counts == {(3, 1): 150, (4, 1): 1050, (5, 1): 150, (6, 4): 150}

    def test_future_dated_outliers_do_not_close_days_or_stop_retraining(
        self, spark, tmp_path
    ):
        future_rows = [
            make_snapshot(9000),
            make_snapshot(2, loaded_at=datetime(2030, 1, 1)),
        ]
        first_batch = (
            make_shopper_snapshots([1])
            + make_shopper_snapshots([2], users=20)
            + future_rows
        )
        assert [
            row.judged_day.day
            for row in self.decisions(spark, tmp_path / "a", [first_batch])
        ] == [1]
        decisions = self.decisions(
            spark, tmp_path / "b", [first_batch, make_shopper_snapshots([2, 3])]
        )
        assert [(row.status, row.promoted) for row in decisions] == [
            ("skipped", 0),
            ("trained", 1),
        ]

    def test_late_day_is_evaluated_but_does_not_replace_newer_model(
        self, spark, tmp_path
    ):
        late_rows = self.contrary(2, delivery_no=1, loaded_at=datetime(2020, 10, 7))
        rows = (
            self.contrary(1)
            + make_shopper_snapshots([3, 4])
            + late_rows
            + make_shopper_snapshots([7])
        )
        *_, newer, older = self.decisions(spark, tmp_path, [rows])
        assert (newer.judged_day.day, newer.promoted) == (4, True)
        assert (older.judged_day.day, older.promoted) == (2, False)
        assert older.challenger_roc_auc > older.serving_roc_auc

    def test_staging_does_not_duplicate_rows_across_windows(
        self, spark, tmp_path, monkeypatch
    ):
        landing = LandingZone(spark, tmp_path / "landing", SCHEMAS["late_snapshots"])
        landing.land(rows := make_shopper_snapshots([1, 2, 3, 4]))
        run = replace(ONE_DAY_RUN, lookback=Lookback(length=3))
        row_counts = []
        original_stage = workspace._stage

        def spy_stage(owner, df, partition_by):
            staged_df = original_stage(owner, df, partition_by)
            row_counts.append(staged_df.count())
            return staged_df

        monkeypatch.setattr(workspace, "_stage", spy_stage)
        process_available_files(
            retraining_writer(landing.stream, str(tmp_path), run, days_open=0)
        )
        assert (
            decision_table(spark, str(tmp_path))
            .read()
            .where("status = 'trained'")
            .count()
            == 2
        )
        assert 0 < max(row_counts) <= len(rows)
