"""Audit the dataset splits of past runs and the quality of served scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from buyerlens.functions.labels import class_counts, has_both_classes, is_valid_label
from buyerlens.operators import metrics
from buyerlens.operators.audiences import SCORING_KEYS, get_latest_scores
from buyerlens.operators.examples import aggregate_daily_labels
from buyerlens.plans.evaluation.predictions import RUN_KEY, RUN_SPLIT_KEY
from buyerlens.settings import REGION, SERVED_CATEGORIES
from buyerlens.sources.snapshots import read_days
from buyerlens.sources.tables import distinct_values, read_table


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance, users with both labels and user leakage from train, per run and split.

    Pre-aggregating by user and split reduces even a hot key like the guest account to a few rows.
    """
    has_user_id = col("user_id").isNotNull()
    is_train = col("split") == "train"
    user_in_train = F.max(is_train).over(Window.partitionBy("user_id", *RUN_KEY))
    leaked_rows = when(col("leaked"), col("positives") + col("negatives")).otherwise(0)
    return (
        read_table(spark, data_dir, "past_predictions")
        .where(is_valid_label())
        .groupBy(*RUN_SPLIT_KEY, "user_id")
        .agg(*class_counts())
        .withColumn("leaked", has_user_id & ~is_train & user_in_train)
        .groupBy(*RUN_SPLIT_KEY)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            try_divide(F.sum("negatives"), F.sum("positives")).alias("np_ratio"),
            count("user_id").alias("n_users"),
            count_if(has_user_id & has_both_classes()).alias("mixed_users"),
            count_if("leaked").alias("leaked_users"),
            F.sum(leaked_rows).alias("leaked_rows"),
        )
    )


def served_score_quality(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = SERVED_CATEGORIES,
    region: str = REGION,
) -> DataFrame:
    """Evaluate served scores against later labels: ROC AUC and Brier score per category and day."""
    served_scores = read_table(spark, data_dir, "served_scores")
    served_scores = served_scores.where(col("category").isin(list(categories)))
    # List the days explicitly so the scan can prune the other snapshot partitions.
    snapshots = read_days(
        spark, data_dir, distinct_values(served_scores, "score_day"), region
    )
    labels = aggregate_daily_labels(snapshots, categories).withColumnRenamed(
        "grass_date", "score_day"
    )
    labeled_scores = get_latest_scores(served_scores).join(
        labels, [*SCORING_KEYS, "user_id"], "left"
    )
    quality_metrics = metrics.compute_auc_from_curve(
        metrics.build_exact_curve(labeled_scores, SCORING_KEYS),
        SCORING_KEYS,
        F.sum("n_rows").alias("n_scored"),
        metrics.brier_score().alias("brier"),
    )
    roc_auc = metrics.if_both_classes("roc_auc")
    return quality_metrics.select(
        *SCORING_KEYS, "n_scored", *metrics.CLASSES, roc_auc, "brier"
    )
