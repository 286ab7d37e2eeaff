"""ROC AUC and precision-recall (PR) AUC, with significance tests and confidence intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hypot, isnull, lag, least, struct, when

from buyerlens.operators import metrics
from buyerlens.operators.binned_metrics import compute_binned_auc
from buyerlens.operators.bootstrap import RESAMPLES, compute_pr_auc_intervals
from buyerlens.plans.evaluation.predictions import (
    RUN_KEY,
    RUN_SPLIT_KEY,
    read_valid_predictions,
)
from buyerlens.settings import TEXT_FEATURES
from buyerlens.sources.tables import overwrite_and_reload, read_table
from buyerlens.sources.workspace import resolve_output_folder

# Critical z-value for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def write_model_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write exact AUCs per run and split; rewriting a run overwrites only its own partition."""
    is_valid = metrics.is_valid_prediction()
    masked_columns = {
        name: when(is_valid, col(name)) for name in ("label", "probability")
    }
    predictions = read_table(spark, data_dir, "past_predictions").withColumns(
        masked_columns
    )
    summaries = summarize_runs(metrics.build_exact_curve(predictions, RUN_SPLIT_KEY))
    return overwrite_and_reload(
        summaries, resolve_output_folder(spark, output, "summaries"), RUN_KEY
    )


def summarize_runs(curves: DataFrame) -> DataFrame:
    """Compute class counts, both AUCs and the ``skipped`` invalid row count per run and split."""
    skipped_count = F.sum(col("n_rows") - col("positives") - col("negatives")).alias(
        "skipped"
    )
    auc_metrics = metrics.compute_auc_from_curve(curves, RUN_SPLIT_KEY, skipped_count)
    return auc_metrics.select(
        *RUN_SPLIT_KEY, *metrics.CLASSES, "skipped", "roc_auc", "pr_auc"
    )


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC per run and split using about 1,000 score bins."""
    return compute_binned_auc(read_valid_predictions(spark, data_dir), RUN_SPLIT_KEY)


def segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test ROC AUC by age range and gender to find underperforming segments."""
    keys = [*RUN_KEY, "feature", "segment"]
    segments = read_valid_predictions(spark, data_dir, "test").unpivot(
        [*RUN_KEY, "label", "probability"], list(TEXT_FEATURES), "feature", "segment"
    )
    mean_probability = metrics.mean_score().alias("mean_probability")
    return metrics.compute_auc_from_curve(
        metrics.build_exact_curve(segments, keys), keys, mean_probability
    ).select(
        *keys, *metrics.CLASSES, metrics.if_both_classes("roc_auc"), "mean_probability"
    )


def compare_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for significant changes in test ROC AUC between consecutive runs of each category."""
    curve = metrics.build_exact_curve(
        read_valid_predictions(spark, data_dir, "test"), RUN_KEY
    )
    runs = metrics.compute_auc_from_curve(
        curve, RUN_KEY, metrics.roc_standard_error().alias("std_error")
    )

    category_window = Window.partitionBy("category").orderBy("run_day")
    previous_run = lag(struct("run_day", "roc_auc", "std_error")).over(category_window)
    auc_delta = col("roc_auc") - col("previous.roc_auc")
    margin_of_error = SIGNIFICANT_Z * hypot("std_error", "previous.std_error")
    verdict = (
        when(isnull("previous"), "first")
        .when(auc_delta > margin_of_error, "better")
        .when(auc_delta < -margin_of_error, "worse")
        .otherwise("same")
    )
    return (
        runs.where(least(*metrics.CLASSES) >= 2)
        .withColumn("previous", previous_run)
        .withColumns({"previous_day": col("previous.run_day"), "verdict": verdict})
        .select(*RUN_KEY, "roc_auc", "std_error", "previous_day", "verdict")
    )


def bootstrap_pr_auc_interval(
    spark: SparkSession, data_dir: str, resamples: int = RESAMPLES
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each run's test PR AUC, since positives are rare."""
    return compute_pr_auc_intervals(
        read_valid_predictions(spark, data_dir, "test"), RUN_KEY, resamples
    )
