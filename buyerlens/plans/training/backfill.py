"""Resumable training backfill over multiple starting days."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerlens.plans.training.daily import train_categories
from buyerlens.settings import LIGHT_BOOSTING, STARTING_DAY, TrainingRun, as_day
from buyerlens.sources.ledger import Ledger
from buyerlens.sources.models import is_saved, model_folder
from buyerlens.sources.workspace import resolve_output_folder
from buyerlens.threads import run_in_parallel

BACKFILL_DAYS = (date(2020, 9, 20), date(2020, 10, 24), STARTING_DAY)
BACKFILL_RUN = TrainingRun(
    categories=("category1", "category9", "category2"), boosting=LIGHT_BOOSTING
)


def resume_category_training(
    spark: SparkSession,
    data_dir: str,
    starting_days: Sequence[date | str] = BACKFILL_DAYS,
    stop_after: date | str = BACKFILL_DAYS[1],
    run: TrainingRun = BACKFILL_RUN,
    output: str | None = None,
) -> DataFrame:
    """Backfill through ``stop_after``, then resume to finish the remaining days.

    The resumed run relies only on the state that the first run persisted in ``output``.
    """
    output = resolve_output_folder(spark, output, "backfill")
    initial_days = [day for day in starting_days if as_day(day) <= as_day(stop_after)]
    backfill_models(spark, data_dir, initial_days, run, output)
    return backfill_models(spark, data_dir, starting_days, run, output).select(
        "starting_day", "category", "status", "attempt", "n_examples", "test_roc_auc"
    )


def backfill_models(
    spark: SparkSession,
    data_dir: str,
    starting_days: Sequence[date | str],
    run: TrainingRun,
    output: str,
) -> DataFrame:
    """Execute ``run`` for each starting day, skipping completed models, and return the task records.

    A model is complete if the ledger marks it as trained and it was fully saved. Skipped and failed
    tasks are retried because their data may have arrived since.
    """
    days = sorted(map(as_day, starting_days))
    ledger = Ledger(spark, f"{output}/ledger")
    is_requested = col("starting_day").isin(days) & col("category").isin(
        *run.categories
    )
    trained_tasks = ledger.tasks().where(is_requested & (col("status") == "trained"))
    completed = {
        (day, category)
        for day, category in trained_tasks.select("starting_day", "category").collect()
        if is_saved(spark, model_folder(output, category, day))
    }
    pending_runs = {}
    for day in days:
        if categories := [
            name for name in run.categories if (day, name) not in completed
        ]:
            pending_runs[day] = replace(run.starting_on(day), categories=categories)

    def train_day(day: date) -> None:
        train_categories(spark, data_dir, pending_runs[day], output, ledger)

    run_in_parallel(spark, train_day, pending_runs)
    return ledger.tasks().where(is_requested)
