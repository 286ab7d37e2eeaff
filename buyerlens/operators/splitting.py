"""Downsample negatives and split examples into train, validation and test sets.

The split functions add a ``split`` column instead of returning three DataFrames, so that the input
is read once and negatives removed by downsampling stay visible as ``dropped``.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from buyerlens.functions.draws import NUM_BUCKETS, md5_bucket, uniform_draw
from buyerlens.functions.labels import class_counts, is_valid_label
from buyerlens.functions.ratios import pn_ratio, sampling_fraction
from buyerlens.functions.values import quoted
from buyerlens.operators.balance import compute_positive_rates
from buyerlens.operators.copies import ensure_copy_number
from buyerlens.operators.examples import get_distinct_examples, labeled_examples
from buyerlens.settings import SPLITS, Lookback, Sampling


class TrainingSets(NamedTuple):
    train: DataFrame
    validation: DataFrame
    test: DataFrame


def assign_split(
    key_cols: Sequence[str], fraction: Column, sampling: Sampling
) -> Column:
    """Return the split assignment for a row uniquely identified by ``key_cols``.

    The three random draws are independent, so changing ``fraction`` does not affect the test set,
    and increasing it only adds negatives.
    """
    quoted_cols = [quoted(name) for name in sorted(key_cols)]
    test_draw, sample_draw, validation_draw = (
        uniform_draw(quoted_cols, salt, sampling.seed)
        for salt in ("test", "keep", "validation")
    )
    return (
        when(test_draw < sampling.test_share, "test")
        .when((col("label") == 0) & (sample_draw >= fraction), "dropped")
        .when(validation_draw < sampling.validation_share, "validation")
        .otherwise("train")
    )


def split_examples(
    examples: DataFrame, fractions: DataFrame, sampling: Sampling
) -> DataFrame:
    """Add ``fraction`` by joining on the other columns of ``fractions``, then assign ``split``."""
    split = assign_split(examples.columns, col("fraction"), sampling)
    with_fraction = examples.join(fractions, fractions.drop("fraction").columns)
    return with_fraction.select(*examples.columns, "fraction", split.alias("split"))


def compute_downsampling_fractions(
    examples: DataFrame, group_cols: Sequence[str], np_ratio: float
) -> DataFrame:
    """Compute each group's sampling ``fraction`` to keep ``np_ratio`` negatives per positive."""
    counts = examples.groupBy(*group_cols).agg(*class_counts())
    return counts.select(
        *group_cols, sampling_fraction(pn_ratio(), np_ratio).alias("fraction")
    )


def split_by_class_ratio(
    examples: DataFrame, sampling: Sampling = Sampling()
) -> DataFrame:
    """Split deduplicated examples, downsampling each requested category by its class ratio."""
    # Safe to broadcast: one row per requested category.
    fractions = broadcast(
        compute_downsampling_fractions(examples, ["category"], sampling.np_ratio)
    )
    return split_examples(examples, fractions, sampling)


def split_window(
    snapshots: DataFrame,
    categories: Sequence[str],
    features: Sequence[str],
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Deduplicate a window of snapshots and split it using each category's class ratio."""
    return split_by_class_ratio(
        get_distinct_examples(snapshots, categories, features), sampling
    )


def split_each_day(
    snapshots: DataFrame,
    lookback: Lookback,
    categories: Sequence[str],
    features: Sequence[str],
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Split all daily snapshots without deduplicating, using the starting day's positive rate."""
    latest_snapshot = snapshots.where(col("grass_date") == lookback.starting_day)
    fraction = sampling_fraction(col("positive_share"), sampling.np_ratio).alias(
        "fraction"
    )
    # Safe to broadcast: one row per requested category.
    fractions = broadcast(
        compute_positive_rates(latest_snapshot, categories).select("category", fraction)
    )
    passthrough_cols = ["grass_date", "copy_no"]
    examples = labeled_examples(
        ensure_copy_number(snapshots), categories, features, passthrough_cols
    )
    return split_examples(examples, fractions, sampling).drop("copy_no")


def split_with_ratio(
    examples: DataFrame, pn_ratio_given: float, sampling: Sampling = Sampling()
) -> DataFrame:
    """Split any DataFrame with a ``label`` column using the given positive-to-negative ratio.

    Duplicate rows are assigned independently. Labels other than 0 and 1 are marked ``rejected``.
    """
    if math.isnan(pn_ratio_given) or pn_ratio_given < 0:
        raise ValueError(
            f"the class ratio must be a number from 0 up, not {pn_ratio_given}"
        )
    numbered = ensure_copy_number(examples)
    fraction = sampling_fraction(lit(float(pn_ratio_given)), sampling.np_ratio)
    split = when(is_valid_label(), assign_split(numbered.columns, fraction, sampling))
    return numbered.withColumn("split", split.otherwise("rejected")).drop("copy_no")


def split_by_user(
    snapshots: DataFrame,
    categories: Sequence[str],
    features: Sequence[str],
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Split like ``split_window``, but by MD5 hash of ``user_id``, excluding null user IDs.

    No user leaks across splits in any category, and other systems can reproduce the assignment.
    """
    examples = get_distinct_examples(
        snapshots.where(col("user_id").isNotNull()), categories, features
    )
    # Safe to broadcast: one row per requested category.
    counts = broadcast(examples.groupBy("category").agg(*class_counts()))
    test_bucket, sample_bucket, val_bucket = (
        md5_bucket("user_id", salt) for salt in ("test", "neg", "val")
    )
    target_negatives = col("positives") * sampling.np_ratio
    exceeds_fraction = (
        sample_bucket * col("negatives") >= target_negatives * NUM_BUCKETS
    )
    split = (
        when(test_bucket >= round(NUM_BUCKETS * (1 - sampling.test_share)), "test")
        .when((col("label") == 0) & exceeds_fraction, "dropped")
        .when(
            val_bucket >= round(NUM_BUCKETS * (1 - sampling.validation_share)),
            "validation",
        )
        .otherwise("train")
    )
    fraction = sampling_fraction(pn_ratio(), sampling.np_ratio)
    return examples.join(counts, "category").select(
        *examples.columns, fraction.alias("fraction"), split.alias("split")
    )


def to_training_sets(split_df: DataFrame) -> TrainingSets:
    """Return the train, validation and test DataFrames without ``split`` and ``fraction``."""
    return TrainingSets(
        *(
            split_df.where(col("split") == name).drop("split", "fraction")
            for name in SPLITS
        )
    )
