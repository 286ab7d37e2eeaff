"""Exact running totals, ranks and quantiles within groups of any size.

A window function sorts each group in a single task. This module instead range-partitions the rows
into partitions of roughly equal size, so that a large group spans many of them. Each partition is
processed independently and then offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    flatten,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from buyerlens.operators.layout import broadcast_if_small
from buyerlens.sources.workspace import checkpoint


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>`` (including the current row) and ``total_<column>`` per group.

    ``order_by`` must be unique within a group, so aggregate ties first. Each partition of a group
    is prefixed with an offset row that holds the sums of the preceding partitions.
    """
    partitioned = checkpoint(
        _range_partition(df, keys, order_by).sortWithinPartitions(*order_by)
    )
    sums = [F.sum(name).alias(name) for name in value_cols]
    offsets = _compute_partition_offsets(
        partitioned.groupBy("_slice", *keys).agg(*sums), keys, value_cols
    )

    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(desc("_opens"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        F.sum(name).over(running_window).alias(f"running_{name}") for name in value_cols
    ]
    totals = [
        first(f"_total_{name}").over(running_window).alias(f"total_{name}")
        for name in value_cols
    ]
    return (
        partitioned.unionByName(
            offsets.withColumn("_opens", lit(True)), allowMissingColumns=True
        )
        # Hash partitioning on ``_slice`` would give some tasks several ranges and others none.
        .repartitionById(max(1, partitioned.rdd.getNumPartitions()), col("_slice"))
        .select(*df.columns, *running_totals, *totals, "_opens")
        .where(isnull("_opens"))
        .drop("_opens")
    )


def add_ranks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the 1-based row number per group as ``rank`` and the group size as ``total_rows``."""
    sorted_df = _range_partition(df, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned = checkpoint(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    sizes = partitioned.groupBy("_slice", *keys).agg(
        count("*").alias("rows"), F.min("_place").alias("_start")
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct("_slice", *keys).alias("_part")
    offsets = _compute_partition_offsets(sizes, keys, ["rows"]).select(
        join_key,
        (col("rows") - col("_start") + 1).alias("_shift"),
        col("_total_rows").alias("total_rows"),
    )
    with_offsets = partitioned.select("*", join_key).join(
        broadcast_if_small(offsets), "_part"
    )
    rank = col("_place") + col("_shift")
    return with_offsets.select(*df.columns, rank.alias("rank"), "total_rows")


def compute_exact_quantiles(
    value_counts: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the ``edges`` of ``n_bins`` equal-frequency bins per group of (``value``, ``n_rows``).

    Edge k is the smallest value with at least ``k / n_bins`` of the rows at or below it.
    """
    totals = add_running_totals(value_counts, keys, ["value"], ["n_rows"])
    edge_index = least(
        expr(f"running_n_rows * {n_bins} div total_n_rows"), lit(n_bins - 1)
    )
    prev_edge_index = expr(f"(running_n_rows - n_rows) * {n_bins} div total_n_rows")
    n_edges = (edge_index - prev_edge_index).cast("int")
    edges = sort_array(flatten(collect_list(array_repeat("value", n_edges))))
    return totals.where(n_edges > 0).groupBy(*keys).agg(edges.alias("edges"))


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Repartition by range and add the partition ID as ``_slice``.

    Range boundaries are sampled, so callers must checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )


def _compute_partition_offsets(
    partition_sums: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Replace each value with its sum over preceding partitions and add ``_total_<column>`` per group."""
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partition_sums.select(
        *partition_sums.drop(*value_cols).columns,
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in value_cols
        ],
        *[F.sum(name).over(full_window).alias(f"_total_{name}") for name in value_cols],
    )
