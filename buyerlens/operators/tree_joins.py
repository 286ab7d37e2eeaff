"""Score models that are too large to broadcast, using one join per tree level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from buyerlens.operators.layout import broadcast_if_small, get_task_slots
from buyerlens.operators.tree_masks import NO_NODE
from buyerlens.operators.unions import union_sources
from buyerlens.sources.workspace import checkpoint

_JOIN_KEYS = ["model_id", "tree_no", "node_no", "salt"]
_NODE_COLUMNS = [
    "node_no",
    "value",
    "feature",
    "threshold",
    "left_values",
    "left_no",
    "right_no",
]


def evaluate_with_joins(
    profiles: DataFrame,
    trees: DataFrame,
    nodes: DataFrame,
    output_name: str,
    text_features: Sequence[str],
) -> DataFrame:
    """Compute the requested output per distinct ``model_id`` and ``profile``, as in ``tree_arrays``.

    Every profile starts at the root, so the join key is salted to avoid skew. Nodes are replicated
    with one salt value per core, and each profile is hashed to a single salt.
    """
    features = profiles.schema["profile"].dataType.names
    split_features = [*features, None]
    n_salts = get_task_slots(profiles.sparkSession)
    nodes = nodes.withColumn("salt", explode(sequence(lit(0), lit(n_salts - 1))))
    nodes = nodes.select(*_JOIN_KEYS, struct(*_NODE_COLUMNS).alias("reached"))
    frontier = (
        profiles.withColumn("salt", pmod(F.hash("profile"), n_salts))
        .join(broadcast_if_small(trees), "model_id")
        .withColumn("node_no", lit(0))
        .join(nodes, _JOIN_KEYS, "left")
        .withColumnRenamed("reached", "node")
        .withColumn("credits", array_repeat(lit(0.0), len(split_features)))
    )
    can_descend = coalesce(col("reached.node_no") > col("node.node_no"), lit(False))
    value_delta = col("reached.value") - col("node.value")
    split_feature = col("node.feature")
    contributions = [
        col("credits")[index]
        + when(split_feature.eqNullSafe(name), value_delta).otherwise(0.0)
        for index, name in enumerate(split_features)
    ]
    completed = []
    while not completed or not frontier.isEmpty():
        with_child = frontier.withColumn(
            "node_no", _select_child(features, text_features)
        )
        joined = checkpoint(with_child.join(nodes, _JOIN_KEYS, "left"))
        completed.append(joined.where(~can_descend))
        updated_cols = {"credits": array(*contributions), "node": col("reached")}
        frontier = joined.where(can_descend).withColumns(updated_cols).drop("reached")

    value = zeroifnull("node.value")
    running_margin = F.sum(value).over(
        Window.partitionBy("model_id", "profile").orderBy("position")
    )
    output_exprs = {
        "margin": array(F.sum(value)),
        "running_margins": _collect_in_tree_order(col("so_far")),
        "credits": array(
            *[F.sum(col("credits")[index]) for index in range(len(split_features))]
        ),
        "stops": _collect_in_tree_order(coalesce("node.node_no", lit(NO_NODE))),
    }
    terminal_nodes = union_sources(completed).withColumn("so_far", running_margin)
    return terminal_nodes.groupBy("model_id", "profile").agg(
        output_exprs[output_name].alias(output_name)
    )


def _select_child(features: Sequence[str], text_features: Sequence[str]) -> Column:
    goes_left = lit(False)
    for name in features:
        value = col("profile")[name]
        if name in text_features:
            split_condition = array_contains("node.left_values", value)
        else:
            split_condition = value <= col("node.threshold")
        goes_left |= (col("node.feature") == name) & split_condition
    return when(goes_left, col("node.left_no")).otherwise(col("node.right_no"))


def _collect_in_tree_order(item: Column) -> Column:
    return sort_array(collect_list(struct("position", item.alias("item"))))["item"]
