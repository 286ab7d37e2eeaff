"""Shared steps for single-category training jobs."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.boosting import InsufficientTrainingDataError, fit_model
from buyerlens.plans.training_sets.prepare import assign_splits, build_window_request
from buyerlens.settings import TrainingRun
from buyerlens.sources.sound_days import ValidDays, with_sound_days
from buyerlens.sources.workspace import stage


def read_splits(spark: SparkSession, data_dir: str, run: TrainingRun) -> DataFrame:
    """Return all examples for the run, materialized once and partitioned by ``split``."""
    return with_sound_days(
        spark, data_dir, build_window_request(run), partial(stage_splits, run=run)
    )


def stage_splits(window: ValidDays, run: TrainingRun) -> DataFrame:
    return stage(assign_splits(window.rows, run), "split")


def fit_if_possible(train_df: DataFrame, run: TrainingRun) -> PipelineModel | None:
    """Fit the run's model, or return None if there is insufficient training data."""
    try:
        return fit_model(train_df, run.features, run.boosting)
    except InsufficientTrainingDataError:
        return None
