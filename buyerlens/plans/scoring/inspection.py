"""Evaluate a given day's models on later profiles and explain their predictions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from buyerlens.operators import model_analysis
from buyerlens.operators.ensembles import Ensembles
from buyerlens.operators.examples import labeled_examples
from buyerlens.operators.layout import ensure_min_partitions
from buyerlens.operators.metrics import CLASSES, compute_exact_auc
from buyerlens.settings import (
    CATEGORIES,
    FEATURES,
    REGION,
    STARTING_DAY,
    Lookback,
    as_day,
)
from buyerlens.sources.snapshots import read_days, read_window
from buyerlens.sources.tables import read_table

MODEL_DAY = date(2020, 10, 29)


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CATEGORIES,
    model_day: date | str = MODEL_DAY,
    day: date | str = STARTING_DAY,
    region: str = REGION,
) -> DataFrame:
    """Compute each saved model's exact ROC AUC and PR AUC on one day of labeled data."""
    ensembles = read_ensembles(spark, data_dir, categories, model_day)
    examples = read_examples(
        spark, data_dir, categories, Lookback(day, length=1), region
    )
    scored_examples = ensembles.with_margin(
        ensembles.pair(ensure_min_partitions(examples))
    )
    auc_metrics = compute_exact_auc(scored_examples, ["model_id"], score="margin")
    return ensembles.models.join(auc_metrics, "model_id", "left").fillna(
        0, list(CLASSES)
    )


def loss_by_boosting_round(
    spark: SparkSession,
    data_dir: str,
    category: str = "category2",
    model_day: date | str = MODEL_DAY,
    day: date | str = STARTING_DAY,
    region: str = REGION,
) -> DataFrame:
    """Compute each saved model's loss per boosting round on a labeled day, to tune tree count."""
    ensembles = read_ensembles(spark, data_dir, [category], model_day)
    examples = read_examples(
        spark, data_dir, [category], Lookback(day, length=1), region
    )
    return model_analysis.compute_staged_loss(
        ensure_min_partitions(examples), ensembles
    )


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    category: str = "category2",
    model_day: date | str = MODEL_DAY,
    day: date | str = Lookback().next_day,
    region: str = REGION,
) -> DataFrame:
    """Explain each profile's score by decomposing its margin into feature contributions."""
    ensembles = read_ensembles(spark, data_dir, [category], model_day)
    snapshots = read_days(spark, data_dir, [as_day(day)], region)
    profiles = snapshots.select(lit(category).alias("category"), "user_id", *FEATURES)
    return model_analysis.explain_margins(ensure_min_partitions(profiles), ensembles)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    category: str = "category2",
    model_day: date | str = MODEL_DAY,
    day: date | str = STARTING_DAY,
    region: str = REGION,
) -> DataFrame:
    """Measure each saved model's Brier score increase per permuted feature on a labeled day."""
    ensembles = read_ensembles(spark, data_dir, [category], model_day)
    examples = read_examples(
        spark, data_dir, [category], Lookback(day, length=1), region
    )
    return model_analysis.compute_permutation_errors(
        ensure_min_partitions(examples), ensembles
    )


def read_ensembles(
    spark: SparkSession, data_dir: str, categories: Sequence[str], model_day: date | str
) -> Ensembles:
    """Read all saved model versions for the given categories and model day."""
    is_selected = col("category").isin(*categories) & (
        col("model_day") == as_day(model_day)
    )
    saved_models = (
        read_table(spark, data_dir, "saved_models")
        .where(is_selected)
        .select("model_id", "category")
    )
    return Ensembles(saved_models, read_table(spark, data_dir, "model_nodes"))


def read_examples(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str],
    lookback: Lookback,
    region: str,
) -> DataFrame:
    """Read a window's rows with valid labels as (category, label, features), keeping duplicates."""
    snapshots = read_window(spark, data_dir, lookback, region)
    return labeled_examples(snapshots, categories, FEATURES).drop("user_id")
