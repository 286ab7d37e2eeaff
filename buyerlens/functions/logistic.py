"""Logistic functions for converting a boosted model's margin to a probability or loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p, rint, when

# Round margins so that the summation order of the trees cannot break a tie or flip a sign.
MARGIN_DECIMALS = 8


def round_margin(margin: Column) -> Column:
    """Round the margin in floating point, which is much faster than the decimal-based ``round``."""
    scale = 10.0**MARGIN_DECIMALS
    rounded = rint(margin * scale) / scale + 0.0
    return when(F.abs(margin) < scale, rounded).otherwise(margin)


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def margin_to_probability(margin: Column) -> Column:
    """Convert a margin (half the log odds) to the positive-class probability."""
    return sigmoid(2 * margin)


def signed_label() -> Column:
    """Map the ``label`` column from {0, 1} to {-1, 1}."""
    return 2 * col("label") - 1
