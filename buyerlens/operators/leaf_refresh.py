"""Refit a stored boosted model's leaf values on new examples, keeping its splits fixed."""

from collections.abc import Mapping
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    monotonically_increasing_id,
)

from buyerlens.operators.ensembles import Ensembles
from buyerlens.operators.tree_masks import NO_NODE
from buyerlens.sources.tables import distinct_values, create_local_table
from buyerlens.sources.workspace import Scratch, cached, stage

TREES_PER_STAGE = 10

_NODE_KEY = ["model_id", "tree_no", "node_no"]
_MIN_ARRAY_SIZE = 255


class _Leaf(NamedTuple):
    tree_no: int
    node_no: int
    n_rows: int
    new_prediction: float


def refit_leaves(examples_df: DataFrame, ensembles: Ensembles) -> DataFrame:
    """Return the example count and ``new_prediction`` for each terminal node the examples reach.

    The trees are traversed once, and examples with the same label and terminal nodes are grouped.
    Each tree then needs one aggregation, which returns one row per leaf.
    """
    examples_df = ensembles.pair(examples_df)
    leaves = []
    for group in ensembles.in_turns():
        for model_id in distinct_values(group.nodes, "model_id"):
            matches_model = col("model_id") == model_id
            with Scratch(examples_df.sparkSession):
                assignments_df = group.with_stops(examples_df.where(matches_model))
                refitted_leaves = _refit_model(
                    assignments_df, group.nodes.where(matches_model)
                )
            leaves += [(model_id, *leaf) for leaf in refitted_leaves]
    schema = (
        "model_id long, tree_no int, node_no int, n_rows long, new_prediction double"
    )
    return create_local_table(examples_df.sparkSession, leaves, schema)


def with_new_leaves(nodes_df: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Apply the refitted leaf predictions to ``nodes_df``, leaving all other nodes unchanged."""
    joined_df = nodes_df.join(
        leaves_df.select(*_NODE_KEY, "new_prediction"), _NODE_KEY, "left"
    )
    updated_df = joined_df.withColumn(
        "prediction", coalesce("new_prediction", "prediction")
    )
    return updated_df.select(*nodes_df.columns)


def _refit_model(assignments_df: DataFrame, nodes_df: DataFrame) -> list[_Leaf]:
    """Refit one model's leaves in ascending tree order.

    Leaf assignments are staged once, with one column per tree. After each batch of trees, only the
    margins are staged again and joined to the next batch's columns. Each pass therefore reads a few
    narrow, cached columns, and losing an executor only requires recomputing the current pass.
    """
    tree_nos = distinct_values(nodes_df, "tree_no")
    leaf_col_by_tree = {
        tree_no: f"stop_{position}" for position, tree_no in enumerate(tree_nos)
    }
    leaf_exprs = [
        f"stops[{position}] AS {name}"
        for position, name in enumerate(leaf_col_by_tree.values())
    ]
    grouped_df = assignments_df.groupBy("label", "stops").agg(
        count("*").alias("n_rows")
    )
    keyed_df = grouped_df.withColumn("route_id", monotonically_increasing_id())
    staged_df = stage(
        keyed_df.selectExpr("route_id", "2 * label - 1 AS sign", "n_rows", *leaf_exprs)
    )
    leaves = []
    sign = col("sign")
    margins_df = staged_df.selectExpr("route_id", "0D AS margin")
    for tree_batch in batched(tree_nos, TREES_PER_STAGE):
        weights_df = nodes_df.where(col("tree_no").isin(*tree_batch)).select(
            "tree_no", "node_no", "tree_weight"
        )
        weights = {
            (tree_no, node_no): weight
            for tree_no, node_no, weight in weights_df.collect()
        }
        margin = col("margin")
        leaf_cols = [leaf_col_by_tree[t] for t in tree_batch]
        batch_df = staged_df.select("route_id", "sign", "n_rows", *leaf_cols).join(
            margins_df, "route_id"
        )
        with cached(batch_df) as cached_df:
            for tree_no in tree_batch:
                is_first_tree = tree_no == tree_nos[0]
                target = (
                    sign if is_first_tree else 4 * sign / (1 + exp(2 * sign * margin))
                )
                refitted_leaves = _compute_leaf_means(
                    cached_df, tree_no, leaf_col_by_tree[tree_no], target
                )
                margin_deltas = {
                    leaf.node_no: weights[tree_no, leaf.node_no] * leaf.new_prediction
                    for leaf in refitted_leaves
                }
                margin += _array_lookup(
                    margin_deltas | {NO_NODE: 0.0}, leaf_col_by_tree[tree_no]
                )
                leaves += refitted_leaves
            margins_df = stage(cached_df.select("route_id", margin.alias("margin")))
    return leaves


def _compute_leaf_means(
    df: DataFrame, tree_no: int, leaf_col: str, target: Column
) -> list[_Leaf]:
    grouped = df.select(
        leaf_col, "n_rows", (target * col("n_rows")).alias("targets")
    ).groupBy(leaf_col)
    return [
        _Leaf(tree_no, node_no, n_rows, target_sum / n_rows)
        for node_no, n_rows, target_sum in grouped.sum("n_rows", "targets").collect()
        if node_no != NO_NODE
    ]


def _array_lookup(values: Mapping[int, float], key_col: str) -> Column:
    """Look up ``key_col`` in ``values`` by array index, since a map literal needs a linear scan.

    Most trees use the same array size, so Spark can reuse its generated code.
    """
    size = _MIN_ARRAY_SIZE
    while len({key % size for key in values}) < len(values):
        size = 2 * size + 1
    slots = {key % size: value for key, value in values.items()}
    entries = ",".join(repr(slots.get(slot, 0.0)) for slot in range(size))
    return expr(
        f"CAST(split('{entries}', ',') AS ARRAY<DOUBLE>)[pmod({key_col}, {size})]"
    )
