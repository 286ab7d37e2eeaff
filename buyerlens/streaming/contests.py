"""Train a challenger for each closed day and promote it if it outperforms the serving model."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, getbit, lit, struct

from buyerlens.operators.boosting import (
    InsufficientTrainingDataError,
    fit_model,
    compute_model_curve,
)
from buyerlens.operators.deliveries import filter_latest_deliveries
from buyerlens.operators.examples import resolve_feature_names, labeled_examples
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.operators.metrics import compute_auc_from_curve, if_both_classes
from buyerlens.operators.splitting import to_training_sets, split_by_class_ratio
from buyerlens.operators.windows import WINDOWS_PER_BLOCK, compute_example_coverage
from buyerlens.plans.tasks import TaskOutcome, attempt_training
from buyerlens.plans.training_sets.prepare import assign_splits
from buyerlens.settings import Method, TrainingRun
from buyerlens.sources.models import load_model, model_folder, save_model
from buyerlens.sources.tables import create_local_table
from buyerlens.sources.workspace import Scratch, stage
from buyerlens.streaming.closing import ClosedDay, arrived_on
from buyerlens.threads import run_in_parallel

_REQUIRED_DAYS_SCHEMA = (
    "closed_on date, judged_day date, grass_date date, block long, windows long"
)


class PromotionDecision(NamedTuple):
    category: str
    model_day: date
    judged_day: date
    closed_on: date
    status: str
    error: str | None
    challenger_roc_auc: float | None
    serving_roc_auc: float | None
    promoted: bool


def build_challenger_run(run: TrainingRun, eval_day: date) -> TrainingRun:
    """Return the challenger's run, whose training window ends before the evaluation day."""
    return run.starting_on(eval_day - timedelta(1))


def get_required_days(run: TrainingRun, eval_day: date) -> list[date]:
    return [eval_day, *build_challenger_run(run, eval_day).lookback.days]


class ChallengerEvaluator:
    """Evaluate one challenger per category and closed day, using data as of the closing date.

    A *load* is the rows of one snapshot delivery that share an arrival date. Each evaluation's
    input is selected on the small table of distinct loads, so rows are not duplicated per window.
    """

    def __init__(
        self,
        snapshots: DataFrame,
        closed_days: Sequence[ClosedDay],
        run: TrainingRun,
        output: str,
    ) -> None:
        self._spark = snapshots.sparkSession
        self._due = closed_days
        self._run = run
        self._output = output
        self._places = {
            closed.day: divmod(i, WINDOWS_PER_BLOCK)
            for i, closed in enumerate(closed_days)
        }
        required_days = [
            (*closed, day, block, 1 << bit)
            for closed, (block, bit) in zip(closed_days, self._places.values())
            for day in get_required_days(run, closed.day)
        ]
        # One row per closed day and snapshot day that it requires.
        required_days = broadcast(
            create_local_table(self._spark, required_days, _REQUIRED_DAYS_SCHEMA)
        )
        delivery_keys = "grass_region", "grass_date", "delivery_no"
        # Use a struct as the join key so that loads with a null delivery_no still match.
        self._rows = snapshots.withColumn(
            "load", struct(*delivery_keys, arrived_on().alias("arrived_on"))
        )
        loads = self._rows.select(*delivery_keys, "load.arrived_on").distinct()
        required_loads = loads.withColumn("load", struct(*loads.columns)).join(
            required_days, "grass_date"
        )
        available_loads = required_loads.where(col("arrived_on") <= col("closed_on"))
        self._uses = stage(filter_latest_deliveries(available_loads, by=["judged_day"]))
        self._judged_loads = broadcast_if_small(
            self._uses.where(~_is_training_row()).select("load")
        )

    def decide(self, serving_days: Mapping[str, date]) -> list[PromotionDecision]:
        """Train all challengers in parallel, then compare them with the serving models in order."""
        spark = self._spark
        days = [closed.day for closed in self._due]
        examples = (
            self._distinct_examples()
            if self._run.method is Method.DEDUPLICATED
            else None
        )

        def train_challenger(task: tuple[str, date]) -> TaskOutcome:
            category, day = task
            with Scratch(spark):
                train_df = self._training_rows(category, day, examples)
                return attempt_training(
                    category, lambda _: self._challenge(category, day, train_df)
                )

        outcomes = run_in_parallel(
            spark, train_challenger, product(self._run.categories, days)
        )

        def decide_promotions(category: str) -> list[PromotionDecision]:
            outcomes_by_day = {day: outcomes[category, day] for day in days}
            return self._in_order(category, outcomes_by_day, serving_days.get(category))

        by_category = run_in_parallel(spark, decide_promotions, self._run.categories)
        return [
            decision for decisions in by_category.values() for decision in decisions
        ]

    def _distinct_examples(self) -> DataFrame:
        """Deduplicate all windows' examples in one shuffle, tagging each with a window bitmask."""
        grouped_loads = self._uses.where(_is_training_row()).groupBy("load", "block")
        df = self._rows.join(
            broadcast_if_small(grouped_loads.agg(bit_or("windows").alias("windows"))),
            "load",
        )
        examples = compute_example_coverage(
            df, self._run.categories, self._run.features
        )
        return stage(examples, "category")

    def _training_rows(
        self, category: str, day: date, examples: DataFrame | None
    ) -> DataFrame:
        """Build a challenger's training split, from the deduplicated ``examples`` if provided."""
        run = replace(build_challenger_run(self._run, day), categories=[category])
        columns = "label", *resolve_feature_names(run.features)
        if examples is None:
            loads = self._uses.where(_is_training_row() & (col("judged_day") == day))
            window_df = self._rows.where(col("grass_date").isin(run.lookback.days))
            splits_df = assign_splits(
                window_df.join(broadcast_if_small(loads), "load", "left_semi"), run
            )
        else:
            block, bit = self._places[day]
            in_window = (col("block") == block) & (getbit("windows", lit(bit)) == 1)
            category_df = examples.where(in_window & (col("category") == category))
            splits_df = split_by_class_ratio(
                category_df.select("category", "user_id", *columns), run.sampling
            )
        return stage(to_training_sets(splits_df).train.select(*columns))

    def _challenge(
        self, category: str, day: date, train_df: DataFrame
    ) -> tuple[PipelineModel, float]:
        """Fit and save a challenger, and return it with its ROC AUC on the evaluation day."""
        run = build_challenger_run(self._run, day)
        model = fit_model(train_df, run.features, run.boosting)
        auc = self._areas(model, category, [day]).get(day)
        if auc is None:
            raise InsufficientTrainingDataError("the judged day lacks a class")
        save_model(
            self._spark,
            model,
            model_folder(self._output, category, run.day),
            run.boosting,
        )
        return model, auc

    def _in_order(
        self,
        category: str,
        outcomes: Mapping[date, TaskOutcome],
        serving_day: date | None,
    ) -> list[PromotionDecision]:
        """Decide a category's promotions in order of closing date.

        The first model only needs a ROC AUC above 0.5. Later ones must be newer than the champion
        (the serving model) and outperform it.
        """
        folder = model_folder(self._output, category, serving_day)
        champion = serving_day and load_model(self._spark, folder)
        champion_aucs = {}
        decisions = []
        for i, (closed_on, day) in enumerate(self._due):
            outcome = outcomes[day]
            model_day = build_challenger_run(self._run, day).day
            model, auc = outcome.result or (None, None)
            if model and champion and not champion_aucs:
                champion_aucs = self._areas(
                    champion, category, [closed.day for closed in self._due[i:]]
                )
            is_newer = serving_day is None or model_day > serving_day
            promoted = (
                model is not None and is_newer and auc > champion_aucs.get(day, 0.5)
            )
            auc_fields = auc, champion_aucs.get(day) if model else None
            status_fields = outcome.status, outcome.error
            key_fields = category, model_day, day, closed_on
            decisions.append(
                PromotionDecision(*key_fields, *status_fields, *auc_fields, promoted)
            )
            if promoted:
                serving_day = model_day
                champion = model
                champion_aucs = {}
        return decisions

    def _areas(
        self, model: PipelineModel, category: str, days: list[date]
    ) -> dict[date, float]:
        df = self._rows.where(col("grass_date").isin(days))
        eval_df = df.join(self._judged_loads, "load").withColumn(
            "judged_day", col("grass_date")
        )
        examples = labeled_examples(
            eval_df, [category], self._run.features, ["judged_day"]
        )
        with Scratch(self._spark):
            auc_df = compute_auc_from_curve(
                compute_model_curve(model, examples, ["judged_day"]), ["judged_day"]
            )
            return dict(
                auc_df.select("judged_day", if_both_classes("roc_auc")).collect()
            )


def _is_training_row() -> Column:
    return col("grass_date") < col("judged_day")
