"""Approximate ROC AUC and PR AUC from binned scores, without shuffling the scored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    percentile_approx,
    sort_array,
    try_element_at,
    when,
)

from buyerlens.operators.layout import broadcast_if_small
from buyerlens.operators.metrics import CLASSES, compute_auc_from_curve, count_by_score

# A range holds at most 1/300 of either class, which bounds the ROC AUC error by 1/600.
QUANTILES_PER_CLASS = 300
_SKETCH_ACCURACY = 10_000


def compute_binned_auc(
    df: DataFrame, keys: Sequence[str], n_quantiles: int = QUANTILES_PER_CLASS
) -> DataFrame:
    """Compute exact class counts and approximate ``roc_auc`` and ``pr_auc`` per group in two scans.

    Range edges are per-class quantiles, so rare positives get the same resolution as negatives.
    Each edge also has its own range, which keeps heavily tied scores exact. Each group has fewer
    than ``4 * n_quantiles`` ranges.
    """
    quantile_levels = array(*[lit(i / n_quantiles) for i in range(1, n_quantiles)])
    quantiles = percentile_approx("probability", quantile_levels, _SKETCH_ACCURACY)
    edges = (
        df.groupBy(*keys, "label")
        .agg(quantiles.alias("edges"))
        .groupBy(*keys)
        .agg(sort_array(array_distinct(flatten(collect_list("edges")))).alias("edges"))
    )
    binned = _add_range_index(
        df.join(broadcast_if_small(edges), list(keys)), max_edges=2 * n_quantiles
    )

    score_window = Window.partitionBy(*keys).orderBy(desc("score"))
    running_totals = {
        f"running_{name}": F.sum(name).over(score_window) for name in CLASSES
    }
    return compute_auc_from_curve(
        count_by_score(binned, keys, "range_no").withColumns(running_totals), keys
    )


def _add_range_index(df: DataFrame, max_edges: int) -> DataFrame:
    """Add ``range_no`` by binary search in ``edges``: even between edges, odd on an edge."""
    probability = col("probability")
    edges_below = col("_edges_below")
    df = df.withColumn("_edges_below", lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        probe_index = edges_below + (1 << bit)
        above_edge = try_element_at("edges", probe_index) < probability
        df = df.withColumn(
            "_edges_below", when(above_edge, probe_index).otherwise(edges_below)
        )
    on_edge = try_element_at("edges", edges_below + 1).eqNullSafe(probability)
    return df.withColumn("range_no", 2 * edges_below + on_edge.cast("int"))
