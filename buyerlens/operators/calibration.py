"""Calibrate a rebalanced model's probabilities to the original class distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

from buyerlens.functions.labels import class_counts, has_both_classes
from buyerlens.functions.logistic import sigmoid, softplus
from buyerlens.operators.layout import broadcast_if_small, fits_broadcast
from buyerlens.sources.workspace import checkpoint

PROBABILITY_BINS = 10
CLIP_LOW, CLIP_HIGH = 0.000001, 0.999999

_MAX_NEWTON_STEPS = 100

# The final step is still applied, so the remaining error is about this tolerance squared.
_STEP_TOLERANCE = 1e-6


def probability_bin() -> Column:
    """Return the zero-based, equal-width bin of ``probability``; 1.0 falls in the last bin."""
    bin_index = floor(col("probability") * PROBABILITY_BINS)
    return least(bin_index, lit(PROBABILITY_BINS - 1)).cast("int")


def compute_odds_factors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the test-to-train odds ratio for each run with both classes in both splits.

    The ratio estimates the fraction of negatives retained by rebalancing.
    """
    split = col("split")
    odds = col("positives") / col("negatives")
    test_odds, train_odds = (
        F.max(when(split == name, odds)) for name in ("test", "train")
    )
    return (
        predictions.where(split.isin("train", "test"))
        .groupBy(*keys, "split")
        .agg(*class_counts())
        .where(has_both_classes())
        .groupBy(*keys)
        .agg((test_odds / train_odds).alias("odds_factor"))
        .dropna(subset="odds_factor")
    )


def build_calibration_table(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute observed, raw and corrected rates on the test split per run and probability bin."""
    raw = col("probability")
    factor = col("odds_factor")
    return (
        predictions.where(col("split") == "test")
        .join(broadcast_if_small(compute_odds_factors(predictions, keys)), list(keys))
        .groupBy(*keys, probability_bin().alias("bin"), "odds_factor")
        .agg(
            count("*").alias("n_rows"),
            avg("label").alias("observed_rate"),
            avg(raw).alias("mean_probability"),
            avg(factor * raw / (factor * raw + 1 - raw)).alias("mean_corrected"),
        )
    )


def fit_platt_scaling(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit Platt scaling per group: log-odds ``slope`` and ``intercept``, and the minimum ``loss``.

    Damped Newton iterations run for all groups at once, with one aggregation over the distinct
    scores per iteration. Groups with a missing class or only one distinct score are excluded.
    """
    clipped = least(greatest("probability", lit(CLIP_LOW)), lit(CLIP_HIGH))
    log_odds = log(clipped / (1 - clipped))
    score_counts = checkpoint(
        df.groupBy(*keys, log_odds.alias("x")).agg(
            count("*").alias("n_rows"), F.sum("label").alias("hits")
        )
    )
    fits = checkpoint(_initialize_fits(score_counts, keys))
    can_broadcast = fits_broadcast(fits)
    state_cols = fits.columns
    aggs = _newton_aggregates()
    updates = _newton_updates()
    step_norm = F.abs("step_a") + F.abs("step_b")
    param_scale = 1 + F.abs("a") + F.abs("b")
    not_converged = step_norm > _STEP_TOLERANCE * param_scale
    for _ in range(_MAX_NEWTON_STEPS):
        joined = score_counts.join(
            broadcast(fits) if can_broadcast else fits, list(keys)
        )
        fits = checkpoint(
            joined.groupBy(*state_cols)
            .agg(*aggs)
            .withColumns(updates)
            .select(*state_cols)
        )
        if fits.where(not_converged).isEmpty():
            break
    else:
        raise RuntimeError(
            f"the sigmoids did not converge in {_MAX_NEWTON_STEPS} steps"
        )

    slope = (col("a") + col("step_a")) / col("scale")
    intercept = col("b") + col("step_b") - slope * col("center")
    coefficients = slope.alias("slope"), intercept.alias("intercept")
    return fits.select(*keys, "positives", "negatives", *coefficients, "loss")


def _initialize_fits(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Initialize ``sigmoid(a * (x - center) / scale + b)`` to each group's smoothed base rate."""
    group_stats = score_counts.groupBy(*keys).agg(
        F.sum("hits").alias("positives"),
        F.sum(col("n_rows") - col("hits")).alias("negatives"),
        (F.sum(col("x") * col("n_rows")) / F.sum("n_rows")).alias("center"),
        (F.max("x") - F.min("x")).alias("scale"),
    )
    return group_stats.where(has_both_classes() & (col("scale") > 0)).withColumns(
        {
            "a": lit(0.0),
            "b": log((col("positives") + 1) / (col("negatives") + 1)),
            "step_a": lit(0.0),
            "step_b": lit(0.0),
            "loss": lit(float("inf")),
        }
    )


def _newton_aggregates() -> list[Column]:
    """Build aggregates for the loss, gradient ``g`` and Hessian ``h`` after the pending step."""
    positives, negatives, n_rows, hits = map(
        col, ("positives", "negatives", "n_rows", "hits")
    )
    x = (col("x") - col("center")) / col("scale")
    z = (col("a") + col("step_a")) * x + col("b") + col("step_b")
    target = hits * ((positives + 1) / (positives + 2)) + (n_rows - hits) / (
        negatives + 2
    )
    residual = n_rows * sigmoid(z) - target
    curvature = n_rows * sigmoid(z) * sigmoid(-z)
    terms = {
        "trial_loss": (n_rows * softplus(z) - target * z) / (positives + negatives),
        "g_a": residual * x,
        "g_b": residual,
        "h_aa": curvature * x * x,
        "h_ab": curvature * x,
        "h_bb": curvature,
    }
    return [F.sum(term).alias(name) for name, term in terms.items()]


def _newton_updates() -> dict[str, Column]:
    """Accept the pending step and compute the next one, or halve it if the loss increased."""
    a, b, step_a, step_b, loss = map(col, ("a", "b", "step_a", "step_b", "loss"))
    g_a, g_b, h_aa, h_ab, h_bb = map(col, ("g_a", "g_b", "h_aa", "h_ab", "h_bb"))
    determinant = h_aa * h_bb - h_ab * h_ab
    accepted = (col("trial_loss") <= loss * (1 + 1e-12)) & (determinant > 0)
    return {
        "a": when(accepted, a + step_a).otherwise(a),
        "b": when(accepted, b + step_b).otherwise(b),
        "step_a": when(accepted, (h_ab * g_b - h_bb * g_a) / determinant).otherwise(
            step_a / 2
        ),
        "step_b": when(accepted, (h_ab * g_a - h_aa * g_b) / determinant).otherwise(
            step_b / 2
        ),
        "loss": when(accepted, col("trial_loss")).otherwise(loss),
    }
