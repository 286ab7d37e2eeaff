"""Validate that stored models are complete and that their trees are well formed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from buyerlens.operators.tree_masks import NO_NODE
from buyerlens.settings import NUMERIC_FEATURES, TEXT_FEATURES
from buyerlens.sources.workspace import stage

_TREE_KEY = ["model_id", "tree_no"]


def validate_models(saved_models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the size, ``bad_trees``, ``depth`` and ``verdict`` of each model in either table.

    The verdict is the first match among ``orphan``, ``empty``, ``malformed``, ``too_deep``,
    ``wrong_rounds`` and ``ok``. Checks against a null hyperparameter are skipped.
    """
    trees = stage(_validate_trees(nodes))
    model_stats = trees.groupBy("model_id").agg(
        count("*").cast("int").alias("n_trees"),
        F.sum("n_nodes").alias("n_nodes"),
        count_if(~col("is_sound")).cast("int").alias("bad_trees"),
        ((F.min("tree_no") != 0) | (F.max("tree_no") != count("*") - 1)).alias(
            "has_gaps"
        ),
    )
    depths = _depths(nodes.join(trees.where("is_sound"), _TREE_KEY, "semi"))
    params = saved_models.select(
        "model_id", "model_params.*", lit(True).alias("is_saved")
    )
    verdict = (
        when(isnull("is_saved"), "orphan")
        .when(col("n_nodes") == 0, "empty")
        .when(col("bad_trees") > 0, "malformed")
        .when(col("depth") > col("max_depth"), "too_deep")
        .when(col("has_gaps") | (col("n_trees") != col("max_iter")), "wrong_rounds")
        .otherwise("ok")
    )
    count_cols = ["n_trees", "n_nodes", "bad_trees"]
    models = params.join(model_stats, "model_id", "full").join(
        depths, "model_id", "left"
    )
    return models.fillna(0, count_cols).select(
        "model_id", *count_cols, "depth", verdict.alias("verdict")
    )


def _validate_trees(nodes: DataFrame) -> DataFrame:
    """Check that every node is a valid leaf or split and every non-root has exactly one parent.

    Each node emits a row for itself and one per child, so the aggregation needs no self-join.
    """
    self_ref = struct("node_no", _is_well_formed().alias("well_formed"))
    null_flag = lit(None).cast("boolean").alias("well_formed")
    child_refs = [
        struct(col(side).alias("node_no"), null_flag)
        for side in ("left_no", "right_no")
    ]
    node_refs = when(isnull("feature"), array(self_ref)).otherwise(
        array(self_ref, *child_refs)
    )
    is_root = col("node_no") == 0
    is_valid = col("well_formed").eqNullSafe(True) & (is_root | (col("n_parents") == 1))
    return (
        nodes.select(*_TREE_KEY, inline(node_refs))
        .groupBy(*_TREE_KEY, "node_no")
        .agg(
            bool_and("well_formed").alias("well_formed"),
            count_if(isnull("well_formed")).alias("n_parents"),
        )
        .groupBy(*_TREE_KEY)
        .agg(
            count("well_formed").alias("n_nodes"),
            (bool_and(is_valid) & bool_or(is_root)).alias("is_sound"),
        )
    )


def _is_well_formed() -> Column:
    feature = col("feature")
    left = col("left_no")
    right = col("right_no")
    is_leaf = feature.isNull() & (left == NO_NODE) & (right == NO_NODE)
    is_categorical_split = feature.isin(*TEXT_FEATURES) & isnotnull("left_values")
    is_numeric_split = feature.isin(*NUMERIC_FEATURES) & isnotnull("threshold")
    has_valid_children = (left != right) & (least(left, right) > col("node_no"))
    return (
        is_leaf | (has_valid_children & (is_categorical_split | is_numeric_split))
    ).eqNullSafe(True)


def _depths(valid_nodes: DataFrame) -> DataFrame:
    """Compute each model's ``depth`` by pointer jumping, doubling the ancestor distance each pass."""
    children = when(isnotnull("feature"), array("left_no", "right_no"))
    links = valid_nodes.select(*_TREE_KEY, explode(children), "node_no", lit(1))
    roots = valid_nodes.where(col("node_no") == 0).select(
        *_TREE_KEY, "node_no", lit(0), lit(0)
    )
    link_cols = [*_TREE_KEY, "node_no", "ancestor", "moves"]
    links = stage(links.union(roots).toDF(*link_cols))
    while not links.where(col("ancestor") != 0).isEmpty():
        ancestors = links.toDF(*_TREE_KEY, "ancestor", "higher", "more_moves")
        distance = col("moves") + col("more_moves")
        next_links = links.join(ancestors, [*_TREE_KEY, "ancestor"]).select(
            *_TREE_KEY, "node_no", "higher", distance
        )
        links = stage(next_links.toDF(*link_cols))
    return links.groupBy("model_id").agg(F.max("moves").alias("depth"))
