"""Model selection on the validation set: early stopping and hyperparameter tuning."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.boosting import (
    InsufficientTrainingDataError,
    bin_examples,
    fit_trees,
    compute_staged_log_losses,
    compute_roc_auc,
)
from buyerlens.operators.splitting import TrainingSets, to_training_sets
from buyerlens.plans.training.daily import save_with_summary
from buyerlens.plans.training.single import read_splits
from buyerlens.settings import Boosting, TrainingRun
from buyerlens.sources.models import model_folder, save_model
from buyerlens.sources.tables import create_local_table
from buyerlens.sources.workspace import leaves_no_scratch, resolve_output_folder
from buyerlens.threads import run_in_parallel

TUNING_RUN = TrainingRun(categories=["category2"], boosting=Boosting(max_iter=10))

_LOSSES_SCHEMA = (
    "round_no int, n_examples long, train_loss double, validation_loss double"
)
_CANDIDATES_SCHEMA = (
    "max_depth int, min_instances int, n_examples long, validation_roc_auc double, "
    "chosen boolean, test_roc_auc double"
)


class _Candidate(NamedTuple):
    boosting: Boosting
    model: PipelineModel | None = None
    validation_roc_auc: float | None = None


@leaves_no_scratch
def train_with_early_stopping(
    spark: SparkSession,
    data_dir: str,
    run: TrainingRun = TrainingRun(categories=["category2"]),
    output: str | None = None,
) -> DataFrame:
    """Train with early stopping and return the train and validation loss for each retained round.

    Training stops when the validation loss no longer improves. The model is saved with only the
    retained trees, along with its summary.
    """
    category = run.category
    examples = read_splits(spark, data_dir, run)
    train_df, validation_df, _ = to_training_sets(examples)
    if train_df.isEmpty() or validation_df.isEmpty():
        return create_local_table(spark, [], _LOSSES_SCHEMA)

    binned = bin_examples(train_df, run.features, run.boosting, validation_df)
    model = fit_trees(binned, run.boosting)
    save_with_summary(
        model, examples, category, run, resolve_output_folder(spark, output, "training")
    )

    n_examples = examples.count()
    train_losses = compute_staged_log_losses(model, binned, held_out=False)
    validation_losses = compute_staged_log_losses(model, binned, held_out=True)
    rows = [
        (round_no, n_examples, *losses)
        for round_no, losses in enumerate(zip(train_losses, validation_losses), start=1)
    ]
    return create_local_table(spark, rows, _LOSSES_SCHEMA)


@leaves_no_scratch
def tune_tree_settings(
    spark: SparkSession,
    data_dir: str,
    run: TrainingRun = TUNING_RUN,
    depths: Sequence[int] = (4, 12),
    node_sizes: Sequence[int] = (64, 512),
    output: str | None = None,
) -> DataFrame:
    """Grid search over tree depth and node size, then save and test only the best model.

    All candidates share the same bins. The one with the highest validation ROC AUC is selected,
    with ties broken in favor of simpler trees.
    """
    model_path = model_folder(
        resolve_output_folder(spark, output, "training"), run.category, run.day
    )
    examples = read_splits(spark, data_dir, run)
    grid_by_complexity = [
        replace(run.boosting, max_depth=depth, min_instances=node_size)
        for depth, node_size in product(
            sorted(depths), sorted(node_sizes, reverse=True)
        )
    ]
    candidates = _fit_candidates(to_training_sets(examples), run, grid_by_complexity)
    best = max(candidates, key=lambda candidate: candidate.validation_roc_auc or 0.0)
    test_roc_auc = None
    if best.model is not None:
        save_model(spark, best.model, model_path, best.boosting)
        test_roc_auc = compute_roc_auc(best.model, to_training_sets(examples).test)

    n_examples, rows = examples.count(), []
    for candidate in candidates:
        tree_params = candidate.boosting.max_depth, candidate.boosting.min_instances
        selection_result = (True, test_roc_auc) if candidate is best else (False, None)
        rows.append(
            (*tree_params, n_examples, candidate.validation_roc_auc, *selection_result)
        )
    return create_local_table(spark, rows, _CANDIDATES_SCHEMA)


def _fit_candidates(
    sets: TrainingSets, run: TrainingRun, grid: Sequence[Boosting]
) -> list[_Candidate]:
    try:
        binning_params = min(grid, key=lambda boosting: boosting.min_instances)
        binned = bin_examples(sets.train, run.features, binning_params)
    except InsufficientTrainingDataError:
        return [_Candidate(boosting) for boosting in grid]

    def fit_candidate(boosting: Boosting) -> _Candidate:
        model = fit_trees(binned, boosting)
        return _Candidate(boosting, model, compute_roc_auc(model, sets.validation))

    return list(run_in_parallel(sets.train.sparkSession, fit_candidate, grid).values())
