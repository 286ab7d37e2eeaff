"""Convert MLlib trees, which split on bins, to node rows that split on raw feature values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    try_divide,
    when,
)

from buyerlens.functions.values import tagged_structs
from buyerlens.operators.binning import FeatureBins
from buyerlens.sources.tables import create_local_table


def to_node_rows(
    trees: DataFrame, tree_weights: Sequence[float], bins: FeatureBins
) -> DataFrame:
    """Convert saved MLlib ``trees`` to ``model_nodes`` rows, without the ``model_id`` column.

    A node row can only list the categories that go left, so the children are swapped wherever MLlib
    sends rows that do not match the category to the left.
    """
    split_values = col("split.leftCategoriesOrThreshold")
    is_text = isnotnull("word")
    should_swap = is_text & array_contains(split_values, 0.0)
    # Safe to broadcast: one row per vector slot, and ``FeatureBins`` caps the number of slots.
    bin_lookup = broadcast(_build_bin_table(trees.sparkSession, bins))
    left = col("leftChild")
    right = col("rightChild")
    return (
        trees.select("treeID", "nodeData.*")
        .join(bin_lookup, col("split.featureIndex") == col("position"), "left")
        .select(
            col("treeID").alias("tree_no"),
            col("id").alias("node_no"),
            get(lit(list(tree_weights)), "treeID").alias("tree_weight"),
            "feature",
            get("bin_tops", get(split_values, 0).cast("int")).alias("threshold"),
            when(is_text, array("word")).alias("left_values"),
            when(should_swap, right).otherwise(left).alias("left_no"),
            when(should_swap, left).otherwise(right).alias("right_no"),
            "prediction",
            when(isnotnull("feature"), col("gain")).alias("gain"),
            F.round(get("impurityStats", 0)).cast("long").alias("n_rows"),
        )
    )


def compute_gain_shares(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n_splits`` and the share of total variance reduction per model and feature."""
    weighted_gain = col("gain") * col("n_rows")
    importances = {}
    for name in features:
        uses_feature = col("feature") == name
        share = try_divide(
            F.sum(when(uses_feature, weighted_gain).otherwise(0.0)),
            F.sum(weighted_gain),
        )
        importances[name] = {"n_splits": count_if(uses_feature), "gain_share": share}
    per_model = nodes.groupBy("model_id").agg(
        tagged_structs("feature", importances).alias("all")
    )
    return per_model.select("model_id", inline("all"))


def _build_bin_table(spark: SparkSession, bins: FeatureBins) -> DataFrame:
    """Map each input vector position to its feature and its category or bin upper bounds."""
    upper_bounds = {
        name: [math.nextafter(bound, -math.inf) for bound in bounds[1:]]
        for name, bounds in bins.bounds.items()
    }
    rows = [
        (index, name, category, upper_bounds.get(name))
        for index, (name, category) in enumerate(bins.slots)
    ]
    schema = "position int, feature string, word string, bin_tops array<double>"
    return create_local_table(spark, rows, schema)
