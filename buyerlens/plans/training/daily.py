"""The daily training job: train, save and evaluate one model per category from the snapshots.

The job writes the following under its output directory:

``models/<category>/<day>/model``
    The fitted pipeline, including its feature encoding.
``summaries``
    ROC AUC and PR AUC per category, day and split.
``class_ratios``
    Each category's class ratio on the starting day, and the time taken to compute the ratios.
``window_reports``
    Missing and skipped days, invalid labels, class ratio, sampling fraction and split sizes.
``ledger``
    Each task's status, error and duration.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from buyerlens.functions.labels import label_name
from buyerlens.operators.boosting import (
    InsufficientTrainingDataError,
    fit_model,
    compute_model_curve,
)
from buyerlens.operators.metrics import CLASSES
from buyerlens.operators.splitting import to_training_sets
from buyerlens.plans.evaluation.areas import summarize_runs
from buyerlens.plans.evaluation.predictions import RUN_KEY, RUN_SPLIT_KEY
from buyerlens.plans.tasks import TaskOutcome, attempt_training
from buyerlens.plans.training_sets.prepare import PreparedSets, prepare_sets
from buyerlens.settings import (
    CATEGORIES,
    DATABASE,
    FEATURES,
    REGION,
    SPLITS,
    STARTING_DAY,
    STRIDED_LOOKBACK,
    Boosting,
    Lookback,
    Method,
    Sampling,
    TrainingRun,
)
from buyerlens.sources.catalog import resolve_snapshot_source
from buyerlens.sources.ledger import Ledger, TaskRecord
from buyerlens.sources.models import model_folder, save_model
from buyerlens.sources.snapshots import Source
from buyerlens.sources.tables import replace_partitions, create_local_table
from buyerlens.sources.workspace import (
    Scratch,
    checkpoint,
    leaves_no_scratch,
    resolve_output_folder,
)
from buyerlens.threads import run_in_parallel

_RESULT_SCHEMA = (
    "category string, split string, positives long, negatives long, n_rows long, "
    "roc_auc double, pr_auc double"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CategoryResult:
    """A category's training outcome, including its model summary rows, and its window report."""

    outcome: TaskOutcome
    report: Row | None = None

    @property
    def has_model(self) -> bool:
        return bool(self.outcome.result)

    def count(self, name: str) -> int:
        return self.report[name] if self.report else 0

    def areas(self, split: str) -> tuple[float | None, float | None]:
        """Return a split's ROC AUC and PR AUC; both are None if there is no model or no rows."""
        split_rows = (row for row in self.outcome.result or [] if row.split == split)
        return next(((row.roc_auc, row.pr_auc) for row in split_rows), (None, None))


def train_category_models(
    spark: SparkSession,
    data_dir: str,
    starting_day: date | str = STARTING_DAY,
    categories: Sequence[str] = CATEGORIES,
    output: str | None = None,
    length: int = Lookback.length,
    features: Sequence[str] = FEATURES,
    sampling: Sampling = Sampling(),
    boosting: Boosting = Boosting(),
    method: Method = Method.DEDUPLICATED,
    region: str = REGION,
    database: str = DATABASE,
    table: str | None = None,
) -> DataFrame:
    """Train, save and evaluate each category's model on the window ending on ``starting_day``.

    If ``table`` is given, snapshots are read from the catalog instead of ``data_dir``.
    """
    lookback = Lookback(starting_day, length)
    run = TrainingRun(
        lookback, categories, features, sampling, boosting, method, region
    )
    return run_training(
        spark, resolve_snapshot_source(data_dir, database, table), run, output
    )


def train_strided_models(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = STRIDED_LOOKBACK,
    category: str = "category1",
    output: str | None = None,
    features: Sequence[str] = FEATURES,
    sampling: Sampling = Sampling(),
    boosting: Boosting = Boosting(),
    region: str = REGION,
) -> DataFrame:
    """Train, save and evaluate one model on all rows of a strided lookback window.

    The default window covers every third day of the last four weeks.
    """
    run = TrainingRun(
        lookback, [category], features, sampling, boosting, Method.EVERY_ROW, region
    )
    return run_training(spark, data_dir, run, output).drop("category")


def run_training(
    spark: SparkSession, source: Source, run: TrainingRun, output: str | None = None
) -> DataFrame:
    """Run the job and return class counts, split size and AUCs for each category and split."""
    output = resolve_output_folder(spark, output, "training")
    results = train_categories(
        spark, source, run, output, Ledger(spark, f"{output}/ledger")
    )
    rows = [
        (category, split, *map(result.count, (*CLASSES, split)), *result.areas(split))
        for category, result in results.items()
        for split in SPLITS
    ]
    return create_local_table(spark, rows, _RESULT_SCHEMA)


@leaves_no_scratch
def train_categories(
    spark: SparkSession, source: Source, run: TrainingRun, output: str, ledger: Ledger
) -> dict[str, CategoryResult]:
    """Prepare data for all categories at once, train them in parallel and record each outcome.

    If preparation fails, its outcome is recorded for every category and nothing is trained.
    """
    task_name = f"the window ending {run.day}"
    prep_outcome = attempt_training(
        task_name, lambda _: _prepare_training_sets(spark, source, run, output)
    )
    datasets = prep_outcome.result

    def train_and_record(category: str) -> CategoryResult:
        result = CategoryResult(prep_outcome)
        if datasets is not None:
            with Scratch(spark):
                outcome = attempt_training(
                    category, lambda _: _train_category(datasets, category, run, output)
                )
            result = CategoryResult(outcome, datasets.reports[category])
        task_metrics = result.count("n_examples"), result.areas("test")[0]
        ledger.record(
            TaskRecord(run.day, category, *result.outcome.ending, *task_metrics)
        )
        return result

    return run_in_parallel(spark, train_and_record, run.categories)


def save_with_summary(
    model: PipelineModel,
    examples: DataFrame,
    category: str,
    run: TrainingRun,
    output: str,
) -> list[Row]:
    """Save a model and its per-split AUC summary, scoring all splits in one pass."""
    model_path = model_folder(output, category, run.day)
    save_model(examples.sparkSession, model, model_path, run.boosting)
    run_key_columns = {"category": lit(category), "run_day": lit(run.day)}
    eval_examples = examples.where(col("split").isin(*SPLITS)).withColumns(
        run_key_columns
    )
    summary = checkpoint(
        summarize_runs(compute_model_curve(model, eval_examples, RUN_SPLIT_KEY))
    )
    replace_partitions(summary, f"{output}/summaries", RUN_KEY)
    return summary.collect()


def _train_category(
    datasets: PreparedSets, category: str, run: TrainingRun, output: str
) -> list[Row]:
    report = datasets.reports[category]
    examples = datasets.of(category)
    if report.status == "no_label_column":
        raise ValueError(f"the snapshots have no column {label_name(category)}")
    if not (report.positives and report.negatives):
        raise InsufficientTrainingDataError(
            f"{report.positives} positives and {report.negatives} negatives"
        )
    if not 0 < report.train_positives < report.train:
        logger.warning(
            "The train split of %s lacks a class, so there is no model", category
        )
        return []
    model = fit_model(to_training_sets(examples).train, run.features, run.boosting)
    return save_with_summary(model, examples, category, run, output)


def _prepare_training_sets(
    spark: SparkSession, source: Source, run: TrainingRun, output: str
) -> PreparedSets:
    datasets = prepare_sets(spark, source, run, output)
    logger.info(
        "Class ratios: %s", [row.asDict() for row in datasets.class_ratios.collect()]
    )
    replace_partitions(
        datasets.class_ratios, f"{output}/class_ratios", ["starting_day", "category"]
    )
    return datasets
