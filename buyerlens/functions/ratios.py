"""Class ratios and sampling fractions computed from the ``positives`` and ``negatives`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit, when


def pn_ratio() -> Column:
    """Return the positive-to-negative ratio: infinity with only positives, 0 with neither class."""
    positives = col("positives")
    negatives = col("negatives")
    return (
        when(negatives > 0, positives / negatives)
        .when(positives > 0, float("inf"))
        .otherwise(0.0)
    )


def sampling_fraction(ratio: Column, np_ratio: Column | float) -> Column:
    """Return the fraction of negatives to sample to get ``np_ratio`` negatives per positive.

    The fraction is capped at 1, so all negatives are kept when there are too few.
    """
    return least(lit(1.0), ratio * np_ratio)


def is_capped(np_ratio: float) -> Column:
    """Check whether there are too few negatives to reach ``np_ratio``."""
    return col("positives") * np_ratio > col("negatives")
