"""A persisted, deduplicated rolling training window, updated incrementally one day at a time."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buyerlens.operators.examples import get_examples_with_last_seen
from buyerlens.settings import TEXT_FEATURES, TrainingRun
from buyerlens.sources.snapshots import read_days
from buyerlens.sources.versioned import VersionedTable
from buyerlens.sources.workspace import resolve_output_folder


def advance_training_window(
    spark: SparkSession,
    data_dir: str,
    run: TrainingRun = TrainingRun(features=TEXT_FEATURES),
    steps: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Advance the stored window of distinct examples one day at a time to the run's starting day.

    If ``output`` has no window yet, it is initialized with the one ending ``steps`` days earlier.
    Each step reads only the stored window and the new day; an example expires when its
    ``last_seen`` falls outside the window. Versions are numbered by day, so an interrupted job
    resumes from the last completed day, and rerunning for the same day is a no-op.
    """
    if run.lookback.stride != 1:
        raise ValueError("only a window of consecutive days can advance day by day")

    def read_examples(days: Sequence[date]) -> DataFrame:
        snapshots = read_days(spark, data_dir, days, run.region)
        return get_examples_with_last_seen(snapshots, run.categories, run.features)

    initial_run = run.starting_on(run.day - timedelta(steps))
    initial_df = read_examples(initial_run.lookback.days)
    output = resolve_output_folder(spark, output, "training-window")
    table = VersionedTable(spark, output, initial_df.schema)
    if table.last_version() is None:
        table.replace(initial_df, initial_run.day.toordinal())

    for version in range(table.last_version() + 1, run.day.toordinal() + 1):
        daily_run = run.starting_on(date.fromordinal(version))
        updated_df = _advance_window(
            table.read(), read_examples([daily_run.day]), daily_run.lookback.first_day
        )
        table.replace(updated_df, version)
    return table.read()


def _advance_window(
    stored_df: DataFrame, new_day_df: DataFrame, first_day: date
) -> DataFrame:
    key_cols = stored_df.drop("last_seen").columns
    unexpired_df = stored_df.where(col("last_seen") >= first_day)
    return (
        unexpired_df.unionByName(new_day_df)
        .groupBy(*key_cols)
        .agg(F.max("last_seen").alias("last_seen"))
    )
