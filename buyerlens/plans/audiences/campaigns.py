"""Build audiences from the ``served_scores`` table, using each user's latest valid daily score."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerlens.operators import audiences
from buyerlens.sources.tables import distinct_values, overwrite_and_reload, read_table
from buyerlens.sources.versioned import VersionedTable
from buyerlens.sources.workspace import resolve_output_folder

CURRENT_SCORES_SCHEMA = (
    "category string, user_id long, score_day date, probability double, "
    "previous_probability double, movement string"
)


def export_top_audiences(
    spark: SparkSession, data_dir: str, percent: int = 10, output: str | None = None
) -> DataFrame:
    """Export the top-scoring users with ranks, overwriting one partition per category and day."""
    top_users = audiences.select_top_audiences(_read_scores(spark, data_dir), percent)
    return overwrite_and_reload(
        top_users,
        resolve_output_folder(spark, output, "audiences"),
        audiences.SCORING_KEYS,
    )


def approx_audience_cutoffs(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Estimate the score cutoffs for the requested audience sizes without ranking every user."""
    return audiences.compute_audience_cutoffs(_read_scores(spark, data_dir), percents)


def best_category_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's highest-ranked category per day.

    Models are rebalanced differently, so their ranks are comparable but their probabilities aren't.
    """
    return audiences.select_best_categories(_read_scores(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily audience overlap between categories."""
    return audiences.compute_audience_overlaps(_read_scores(spark, data_dir))


def merge_current_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert each new day into the current scores table, oldest first.

    ``movement`` records whether a user entered or left a category's audience. An interrupted job
    resumes after the last merged day.
    """
    served_scores = audiences.filter_valid_scores(
        read_table(spark, data_dir, "served_scores")
    )
    table = VersionedTable(
        spark,
        resolve_output_folder(spark, output, "current-scores"),
        CURRENT_SCORES_SCHEMA,
    )
    if table.last_version() is not None:
        served_scores = served_scores.where(
            col("score_day") > date.fromordinal(table.last_version())
        )
    for day in distinct_values(served_scores, "score_day"):
        day_scores = audiences.get_latest_scores(
            served_scores.where(col("score_day") == day)
        )
        table.replace(
            audiences.upsert_daily_scores(table.read(), day_scores), day.toordinal()
        )
    return table.read()


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return audiences.get_latest_scores(read_table(spark, data_dir, "served_scores"))
