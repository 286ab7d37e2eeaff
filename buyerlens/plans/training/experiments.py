"""Experiments that fit lightweight models to evaluate training configurations."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, lit, when

from buyerlens.functions.labels import class_counts, has_both_classes
from buyerlens.operators import metrics
from buyerlens.operators.boosting import compute_model_curve, compute_roc_auc, score
from buyerlens.operators.examples import get_distinct_examples, labeled_examples
from buyerlens.operators.splitting import to_training_sets, assign_split
from buyerlens.operators.unions import union_sources
from buyerlens.plans.training.single import fit_if_possible, read_splits, stage_splits
from buyerlens.plans.training_sets.prepare import build_window_request
from buyerlens.settings import (
    LIGHT_BOOSTING,
    STARTING_DAY,
    TRAIN_ONLY,
    Method,
    TrainingRun,
    as_day,
)
from buyerlens.sources.snapshots import read_days, read_window
from buyerlens.sources.sound_days import ValidDays, with_sound_days
from buyerlens.sources.tables import materialize_locally, create_local_table
from buyerlens.sources.workspace import leaves_no_scratch, stage
from buyerlens.threads import run_in_parallel

SWEEP_RUN = TrainingRun(categories=["category1"], boosting=LIGHT_BOOSTING)
BACKTEST_RUN = TrainingRun(
    categories=["category2"], sampling=TRAIN_ONLY, boosting=LIGHT_BOOSTING
)

_SWEEP_SCHEMA = (
    "np_ratio int, fraction double, train_rows long, roc_auc double, pr_auc double, "
    "mean_probability double"
)
_METHODS_SCHEMA = (
    "method string, train_rows long, test_roc_auc double, next_day_roc_auc double"
)


@leaves_no_scratch
def np_ratio_sweep(
    spark: SparkSession,
    data_dir: str,
    run: TrainingRun = SWEEP_RUN,
    np_ratios: Sequence[int] = (1, 2, 4),
) -> DataFrame:
    """Compare negative downsampling ratios by training size and metrics on a shared test set."""
    window = read_window(spark, data_dir, run.lookback, run.region)
    examples = stage(get_distinct_examples(window, [run.category], run.features))
    positives, negatives = examples.agg(*class_counts()).first()

    def run_trial(np_ratio: int) -> tuple:
        fraction = min(1.0, positives / negatives * np_ratio) if negatives else 1.0
        split = assign_split(examples.columns, lit(fraction), run.sampling)
        train, _, test = to_training_sets(examples.withColumn("split", split))
        return (
            np_ratio,
            fraction,
            train.count(),
            *_evaluate_model(fit_if_possible(train, run), test),
        )

    return create_local_table(
        spark, run_in_parallel(spark, run_trial, np_ratios).values(), _SWEEP_SCHEMA
    )


@leaves_no_scratch
def compare_example_methods(
    spark: SparkSession,
    data_dir: str,
    run: TrainingRun = SWEEP_RUN,
    methods: Sequence[Method] = tuple(Method),
) -> DataFrame:
    """Compare methods of building training examples by their next-day ROC AUC.

    Each method holds out different rows, so test AUCs are not comparable, but next-day AUCs are.
    The gap between the two shows how biased a method's own test estimate is.
    """
    next_day = read_days(spark, data_dir, [run.lookback.next_day], run.region)
    next_day_examples = stage(labeled_examples(next_day, [run.category], run.features))

    def stage_splits_by_method(window: ValidDays) -> dict[Method, DataFrame]:
        runs = {method: replace(run, method=method) for method in methods}
        return run_in_parallel(
            spark, lambda method: stage_splits(window, runs[method]), methods
        )

    # EVERY_ROW has the broadest read requirements, so one read covers all methods.
    request = build_window_request(replace(run, method=Method.EVERY_ROW))
    examples_by_method = with_sound_days(
        spark, data_dir, request, stage_splits_by_method
    )

    def run_trial(method: Method) -> tuple:
        train, _, test = to_training_sets(examples_by_method[method])
        model = fit_if_possible(train, run)
        aucs = [
            compute_roc_auc(model, examples) if model else None
            for examples in (test, next_day_examples)
        ]
        return str(method), train.count(), *aucs

    return create_local_table(
        spark, run_in_parallel(spark, run_trial, methods).values(), _METHODS_SCHEMA
    )


@leaves_no_scratch
def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    run: TrainingRun = BACKTEST_RUN,
    starting_days: Sequence[date | str] = (
        date(2020, 10, 17),
        date(2020, 10, 24),
        STARTING_DAY,
    ),
    horizon: int = 4,
) -> DataFrame:
    """Retrain as of each starting day and evaluate on each of the following ``horizon`` days.

    Unlike a random holdout, this shows how quickly model performance decays. No data after a
    starting day leaks into its model or feature encoding.
    """
    days = sorted(set(map(as_day, starting_days)))
    days_ahead = range(1, horizon + 1)

    def train_and_score(day: date) -> DataFrame:
        return _score_future_days(spark, data_dir, run.starting_on(day), days_ahead)

    predictions = union_sources(
        list(run_in_parallel(spark, train_and_score, days).values())
    )
    keys = ["starting_day", "days_ahead"]
    has_model = (count("score") > 0).alias("has_model")
    aucs = metrics.compute_auc_from_curve(
        metrics.build_exact_curve(predictions, keys), keys, has_model
    )

    eval_grid = [(day, offset) for day in days for offset in days_ahead]
    is_evaluable = col("has_model") & has_both_classes()
    auc_columns = [
        when(is_evaluable, col(name)).alias(name) for name in ("roc_auc", "pr_auc")
    ]
    return materialize_locally(
        create_local_table(spark, eval_grid, "starting_day date, days_ahead int")
        .join(aucs, keys, "left")
        .fillna(0, list(metrics.CLASSES))
        .select(*keys, *metrics.CLASSES, *auc_columns)
    )


def _evaluate_model(model: PipelineModel | None, test: DataFrame) -> tuple:
    """Return ROC AUC, PR AUC and mean probability; all None if the model or a class is missing."""
    metric_names = "roc_auc", "pr_auc", "mean_probability"
    if model is None:
        return (None,) * len(metric_names)
    curve = compute_model_curve(model, test)
    summary = metrics.compute_auc_from_curve(
        curve, [], metrics.mean_score().alias("mean_probability")
    )
    return tuple(summary.select(*map(metrics.if_both_classes, metric_names)).first())


def _score_future_days(
    spark: SparkSession, data_dir: str, run: TrainingRun, days_ahead: Sequence[int]
) -> DataFrame:
    """Return examples from the days after the run, scored by its model if one can be trained."""
    examples = read_splits(spark, data_dir, run)
    positives, negatives = examples.agg(*class_counts()).first()
    model = (
        fit_if_possible(to_training_sets(examples).train, run)
        if positives and negatives
        else None
    )

    future_snapshots = read_days(
        spark, data_dir, [run.day + timedelta(n) for n in days_ahead], run.region
    )
    scored = score(
        model,
        labeled_examples(
            future_snapshots, [run.category], run.features, ["grass_date"]
        ),
    )
    starting_day = lit(run.day)
    return scored.withColumns(
        {
            "starting_day": starting_day,
            "days_ahead": datediff("grass_date", starting_day),
        }
    )
