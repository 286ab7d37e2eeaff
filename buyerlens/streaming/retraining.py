"""Retrain as each day closes and promote better models without interrupting scoring.

The job writes the following under its output folder:

``snapshots``
    The region's rows from all deliveries, partitioned by day and batch.
``arrivals``
    Row counts by snapshot day and arrival, used to determine when a day closes.
``models/<category>/<day>/model``
    Every challenger model, promoted or not.
``decisions``
    Both models' ROC AUC and the promotion decision, per category and evaluation day.
``scores``
    Each profile's predicted probability from the model that was serving when it arrived.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from buyerlens.operators.boosting import score
from buyerlens.operators.deliveries import mark_as_original
from buyerlens.operators.unions import union_sources
from buyerlens.settings import ALLOWED_LATENESS_DAYS, TRAIN_ONLY, Boosting, TrainingRun
from buyerlens.sources import files
from buyerlens.sources.models import load_model, model_folder
from buyerlens.sources.snapshots import read_snapshots
from buyerlens.sources.tables import (
    read_partitioned,
    read_table,
    replace_partitions,
    create_local_table,
)
from buyerlens.sources.versioned import VersionedTable
from buyerlens.sources.workspace import resolve_output_folder
from buyerlens.streaming.closing import ArrivalTracker, ClosedDay, arrived_on
from buyerlens.streaming.contests import ChallengerEvaluator, get_required_days
from buyerlens.streaming.landing import create_batch_writer
from buyerlens.streaming.replay import replay, snapshot_feed
from buyerlens.threads import run_in_parallel

# Default to small models because a replay fits one per category and day of history.
RETRAINING_RUN = TrainingRun(
    sampling=TRAIN_ONLY, boosting=Boosting(max_iter=5, max_depth=3, min_instances=32)
)

_DECISIONS_SCHEMA = (
    "category string, model_day date, judged_day date, closed_on date, status string, "
    "error string, challenger_roc_auc double, serving_roc_auc double, promoted boolean"
)


def stream_retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    run: TrainingRun = RETRAINING_RUN,
    output: str | None = None,
) -> DataFrame:
    """Retrain as replayed days close, promote only better models, and return the decisions.

    ``rows_scored`` is the number of profiles each challenger scored after promotion.
    """
    originals = mark_as_original(read_snapshots(spark, data_dir))
    snapshots = union_sources(
        [originals, read_table(spark, data_dir, "late_snapshots")]
    )
    output = resolve_output_folder(spark, output, "retraining")
    feed = snapshot_feed(
        snapshots, run.categories, ["user_id", "delivery_no", *run.features]
    )
    replay(partial(retraining_writer, run=run), output, feed)

    key_schema = StructType.fromDDL("category string, model_day date")
    scores = read_partitioned(spark, f"{output}/scores", key_schema, ["category"])
    score_counts = scores.groupBy(key_schema.names).agg(count("*").alias("rows_scored"))
    decisions = decision_table(spark, output).read().drop("error")
    return decisions.join(score_counts, key_schema.names, "left").fillna(
        0, "rows_scored"
    )


def decision_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/decisions", _DECISIONS_SCHEMA)


def retraining_writer(
    snapshots: DataFrame,
    output: str,
    run: TrainingRun = RETRAINING_RUN,
    days_open: int = ALLOWED_LATENESS_DAYS,
) -> DataStreamWriter:
    """Evaluate a challenger per category as each day closes, and score incoming ``snapshots``.

    The ``closing`` module defines when a day closes. The challenger trains on the preceding window,
    so the evaluation day is held out from both it and the serving model. Only rows with each day's
    highest ``delivery_no`` are used. A promoted model scores rows loaded after its evaluation day
    closed. Results are independent of batch boundaries as long as rows arrive in order.
    """
    job = _RetrainingJob(
        snapshots.sparkSession, snapshots.schema, output, run, days_open
    )
    return create_batch_writer(
        snapshots.where(col("grass_region") == run.region), job.handle, output
    )


class _RetrainingJob:
    def __init__(
        self,
        spark: SparkSession,
        schema: StructType,
        output: str,
        run: TrainingRun,
        days_open: int,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.output = output
        self.run = run
        self.store = f"{output}/snapshots"
        self.clock = ArrivalTracker(spark, f"{output}/arrivals", days_open)
        self.decisions = decision_table(spark, output)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Every step is idempotent, so retries are safe."""
        batch_df = batch_df.withColumn("batch_id", lit(batch_id))
        replace_partitions(batch_df, self.store, ["grass_date", "batch_id"])
        self.clock.add(batch_df, batch_id)

        history = self.decisions.read(before=batch_id)
        evaluated_days = {
            day for (day,) in history.select("judged_day").distinct().collect()
        }
        pending = [
            closed
            for closed in self.clock.closed_days()
            if closed.day not in evaluated_days
        ]
        if pending and not self.decisions.has(batch_id):
            promotions = (
                history.where("promoted").groupBy("category").agg(F.max("model_day"))
            )
            evaluator = ChallengerEvaluator(
                self._stored_rows(pending), pending, self.run, self.output
            )
            serving_model_days = dict(promotions.collect())
            new_decisions = create_local_table(
                self.spark, evaluator.decide(serving_model_days), _DECISIONS_SCHEMA
            )
            self.decisions.replace(history.unionByName(new_decisions), batch_id)
        self._write_scores(batch_df)

    def _stored_rows(self, pending: Sequence[ClosedDay]) -> DataFrame:
        days = sorted(
            {
                day
                for closed in pending
                for day in get_required_days(self.run, closed.day)
            }
        )
        folders = [
            f"{self.store}/{files.partition_folder('grass_date', day)}" for day in days
        ]
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        return read_partitioned(
            self.spark, self.store, self.schema, [], existing_folders
        )

    def _write_scores(self, batch_df: DataFrame) -> None:
        """Score each row with the models serving on its arrival date and write the results.

        Except during a backfill, a batch uses one model per category, or two around a promotion.
        """
        min_date, max_date = batch_df.agg(
            F.min(arrived_on()), F.max(arrived_on())
        ).collect()[0]
        window = Window.partitionBy("category").orderBy("model_day")
        start, end = col("closed_on"), col("until")
        serving_periods = (
            self.decisions.read()
            .where("promoted")
            .withColumn("until", coalesce(lead(start).over(window), lit(date.max)))
            .where((start < end) & (start < lit(max_date)) & (end >= lit(min_date)))
            .select("category", "model_day", start, end)
        )

        def score_period(period: tuple[str, date, date, date]) -> DataFrame:
            category, model_day, closed_on, end_date = period
            model = load_model(
                self.spark, model_folder(self.output, category, model_day)
            )
            period_df = batch_df.where(
                (arrived_on() > closed_on) & (arrived_on() <= end_date)
            )
            scores = score(model, period_df).select(
                "user_id", "grass_date", "batch_id", "probability"
            )
            return scores.withColumns(
                {"category": lit(category), "model_day": lit(model_day)}
            )

        if score_dfs := list(
            run_in_parallel(
                self.spark, score_period, serving_periods.collect()
            ).values()
        ):
            partition_cols = ["category", "batch_id"]
            replace_partitions(
                union_sources(score_dfs), f"{self.output}/scores", partition_cols
            )
