"""Compute exact ROC and precision-recall curves and derived metrics for many groups at once.

Rows are first aggregated into *score counts*, one row per distinct score, which makes ties cheap.
A *curve* adds running totals in descending score order: ``running_positives`` is the true positive
count and ``running_negatives`` the false positive count at each threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from buyerlens.functions.labels import class_counts, has_both_classes, is_valid_label
from buyerlens.functions.values import is_probability
from buyerlens.operators.ranking import add_running_totals

CLASSES = ("positives", "negatives")


def is_valid_prediction() -> Column:
    """Check that a prediction has label 0 or 1 and a valid probability."""
    return is_valid_label() & is_probability()


def count_by_score(
    df: DataFrame, keys: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Compute ``n_rows`` (regardless of label) and class counts per group and distinct ``score``."""
    grouped = df.groupBy(*keys, col(score).alias("score"))
    return grouped.agg(F.count("*").alias("n_rows"), *class_counts())


def build_curve_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return add_running_totals(counts_df, keys, [desc("score")], CLASSES)


def build_exact_curve(
    df: DataFrame, keys: Sequence[str], score: str = "probability"
) -> DataFrame:
    return build_curve_from_counts(count_by_score(df, keys, score), keys)


def precision() -> Column:
    """Return the precision at each threshold of a curve."""
    tp = col("running_positives")
    fp = col("running_negatives")
    return try_divide(tp, tp + fp)


def compute_auc_from_curve(
    curve_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute class counts, ``roc_auc``, ``pr_auc`` and any ``extra_aggs`` per group.

    Tied pairs count as 0.5. The precision-recall curve starts at recall 0 with its first precision.
    As in Spark's evaluator, both AUCs are 1 with only positives and 0 with only negatives. They are
    null if there are no labeled rows.
    """
    positives, negatives = map(col, CLASSES)
    prev_tp = col("running_positives") - positives
    prev_fp = col("running_negatives") - negatives
    prev_predicted_positives = prev_tp + prev_fp
    prev_precision = coalesce(
        try_divide(prev_tp, prev_predicted_positives), precision()
    )
    concordant_pairs = F.sum(negatives * (prev_tp + positives / 2))
    trapezoid_sum = F.sum(positives * (prev_precision + precision()) / 2)

    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    both_classes_present = (total_positives > 0) & (total_negatives > 0)
    single_class_auc = when(total_positives > 0, 1.0).when(total_negatives > 0, 0.0)
    roc_auc = when(
        both_classes_present, concordant_pairs / total_positives / total_negatives
    )
    pr_auc = when(both_classes_present, trapezoid_sum / total_positives)
    return curve_df.groupBy(*keys).agg(
        total_positives.alias("positives"),
        total_negatives.alias("negatives"),
        roc_auc.otherwise(single_class_auc).alias("roc_auc"),
        pr_auc.otherwise(single_class_auc).alias("pr_auc"),
        *extra_aggs,
    )


def compute_exact_auc(
    df: DataFrame, keys: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Compute class counts, ``roc_auc`` and ``pr_auc`` per group of labeled, scored rows."""
    return compute_auc_from_curve(build_exact_curve(df, keys, score), keys)


def if_both_classes(name: str) -> Column:
    """Return the named metric, or null for single-class groups, where it would be misleading."""
    return when(has_both_classes(), col(name)).alias(name)


def mean_score() -> Column:
    """Aggregate score counts into the mean score, weighted by row count."""
    return F.sum(col("score") * col("n_rows")) / F.sum("n_rows")


def brier_score() -> Column:
    """Aggregate score counts into the Brier score (mean squared error over labeled rows)."""
    score, positives, negatives = col("score"), *map(col, CLASSES)
    squared_errors = positives * (1 - score) ** 2 + negatives * score**2
    return try_divide(F.sum(squared_errors), F.sum(positives + negatives))


def roc_standard_error() -> Column:
    """Aggregate a curve into the DeLong standard error of its ROC AUC.

    A row's placement value is the fraction of the other class that it is ranked correctly against.
    """
    positives, negatives = map(col, CLASSES)
    negatives_below = col("total_negatives") - col("running_negatives") + negatives / 2
    positives_above = col("running_positives") - positives / 2
    return sqrt(
        _variance_of_mean(
            try_divide(negatives_below, col("total_negatives")), positives
        )
        + _variance_of_mean(
            try_divide(positives_above, col("total_positives")), negatives
        )
    )


def confusion_counts(predicted: Column, actual: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring rows with a null input."""
    return [
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & actual).alias("fn"),
        count_if(~predicted & ~actual).alias("tn"),
    ]


def find_best_f1_thresholds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the highest ``threshold`` that maximizes F1 for each group with at least one positive."""
    tp = col("running_positives")
    fp = col("running_negatives")
    f1 = 2 * tp / (tp + fp + col("total_positives"))
    # F1 can only increase at a threshold that adds a positive.
    candidates_df = build_exact_curve(df, keys).where(col("positives") > 0)
    best = F.max(struct(f1.alias("f1"), "score"))
    return candidates_df.groupBy(*keys).agg(best["score"].alias("threshold"))


def build_lift_table(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute size, positives, ``lift`` and cumulative gain (``captured``) per group and decile.

    Rows with tied scores are all assigned to the decile of the first tied row.
    """
    n_rows_above_sql = "running_positives + running_negatives - n_rows"
    decile = expr(
        f"1 + 10 * ({n_rows_above_sql}) div (total_positives + total_negatives)"
    ).cast("int")
    total_positives = F.max("total_positives")
    base_rate = total_positives / (total_positives + F.max("total_negatives"))
    return (
        build_exact_curve(df, keys)
        .groupBy(*keys, decile.alias("decile"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("positives").alias("positives"),
            F.min("score").alias("min_probability"),
            try_divide(F.sum("positives") / F.sum("n_rows"), base_rate).alias("lift"),
            try_divide(F.max("running_positives"), total_positives).alias("captured"),
        )
    )


def _variance_of_mean(value: Column, weight: Column) -> Column:
    count = F.sum(weight).cast("double")
    sum_of_squares = F.sum(weight * value * value) - try_divide(
        F.sum(weight * value) ** 2, count
    )
    return try_divide(greatest(sum_of_squares, lit(0.0)), count * (count - 1))
