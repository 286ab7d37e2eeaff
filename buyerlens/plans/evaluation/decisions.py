"""Select decision thresholds and report each run's metrics by threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, try_divide

from buyerlens.functions.values import tagged_structs
from buyerlens.operators import metrics
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.plans.evaluation.predictions import RUN_KEY, read_valid_predictions
from buyerlens.settings import DECISION_THRESHOLD


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's test ROC and precision-recall curves, one point per distinct probability."""
    return metrics.build_exact_curve(
        read_valid_predictions(spark, data_dir, "test"), RUN_KEY
    ).select(
        *RUN_KEY,
        col("score").alias("threshold"),
        col("running_positives").alias("true_positives"),
        col("running_negatives").alias("false_positives"),
        try_divide("running_positives", "total_positives").alias("recall"),
        try_divide("running_negatives", "total_negatives").alias("false_positive_rate"),
        metrics.precision().alias("precision"),
    )


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's lift table of buyers captured per score decile of the test split."""
    return metrics.build_lift_table(
        read_valid_predictions(spark, data_dir, "test"), RUN_KEY
    )


def choose_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test confusion matrix at the default and best F1 thresholds.

    The threshold is tuned on the validation split only. ``default`` predicts positive above 0.5, as
    the model does; ``best_f1`` predicts positive at or above its threshold.
    """
    validation = read_valid_predictions(spark, data_dir, "validation")
    best_thresholds = broadcast_if_small(
        metrics.find_best_f1_thresholds(validation, RUN_KEY)
    )
    probability = col("probability")
    default_threshold = lit(DECISION_THRESHOLD)
    tuned_threshold = col("threshold")
    rules = {
        "default": {
            "threshold": default_threshold,
            "picked": probability > default_threshold,
        },
        "best_f1": {
            "threshold": tuned_threshold,
            "picked": probability >= tuned_threshold,
        },
    }
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return (
        read_valid_predictions(spark, data_dir, "test")
        .join(best_thresholds, RUN_KEY)
        # Add a placeholder row per run so runs without test rows stay in the output.
        .unionByName(best_thresholds, allowMissingColumns=True)
        .select(*RUN_KEY, "label", inline(tagged_structs("rule", rules)))
        .groupBy(*RUN_KEY, "rule", "threshold")
        .agg(*metrics.confusion_counts(col("picked"), col("label") == 1))
        .withColumn("test_f1", try_divide(2 * tp, 2 * tp + fp + fn))
    )
