"""Score with tree ensembles stored as tables: one row per saved model, one row per node.

Traversal starts at node 0 of each tree. A row goes left if its numeric value (null and NaN as 0) is
at most the node's threshold, or its text value (null as ``unknown``) is in the node's left values.
Otherwise it goes right. A node is terminal if the chosen child is not a higher-numbered node of the
tree. A node's value is its prediction times its tree weight, and a row's margin is the sum of its
terminal nodes' values.
"""

from collections.abc import Iterator, Sequence
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    count_if,
    get,
    lead,
    octet_length,
    posexplode_outer,
    row_number,
    struct,
    when,
    zeroifnull,
)

from buyerlens.functions.logistic import round_margin
from buyerlens.functions.values import fill_missing_number, fill_missing_text
from buyerlens.operators import tree_arrays
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.operators.tree_joins import evaluate_with_joins
from buyerlens.operators.tree_masks import compile_trees
from buyerlens.operators.unions import union_sources
from buyerlens.settings import NUMERIC_FEATURES, TEXT_FEATURES
from buyerlens.sources.tables import distinct_values
from buyerlens.sources.workspace import stage

cloudpickle.register_pickle_by_value(tree_arrays)

# Memory budget for compiling one broadcast. The broadcast itself is several times smaller, and a
# model of 210 complete trees of depth 12 with 32 bins per feature still fits.
MAX_COMPILED_BYTES = 512 << 20

_BYTES_PER_NODE = 128


class _CompiledModels(NamedTuple):
    broadcast: Broadcast
    left_to_joins: list[int]


def get_latest_models(saved_models_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest saved model per group, ordered by model day, then save time, then ID."""
    order_cols = [
        name for name in ("model_day", "saved_at", "model_id") if name not in by
    ]
    latest_df = saved_models_df.groupBy(*by).agg(
        F.max(struct(*order_cols)).alias("newest")
    )
    return latest_df.select(*by, "newest.*")


def compute_serving_periods(saved_models_df: DataFrame) -> DataFrame:
    """Return serving periods from ``model_day`` (exclusive) to ``replaced_on`` (inclusive), if any."""
    next_model_day = lead("model_day").over(
        Window.partitionBy("category").orderBy("model_day")
    )
    latest_df = get_latest_models(saved_models_df, ["category", "model_day"])
    return latest_df.select(
        "category", "model_id", "model_day", next_model_day.alias("replaced_on")
    )


class Ensembles:
    """Score profiles with the models in ``models_df`` (rows with ``model_id`` and ``category``).

    Model sizes are estimated up front, and models are broadcast in size-limited groups to avoid a
    shuffle. Groups run sequentially, so only one broadcast exists at a time. A model that exceeds
    the limit on its own falls back to join-based scoring.
    """

    def __init__(
        self,
        models_df: DataFrame,
        model_nodes: DataFrame,
        texts: Sequence[str] = TEXT_FEATURES,
        numbers: Sequence[str] = NUMERIC_FEATURES,
        max_bytes: int = MAX_COMPILED_BYTES,
    ) -> None:
        self.models = broadcast_if_small(models_df)
        self.nodes = model_nodes.join(self.models, "model_id", "left_semi").withColumn(
            "value", col("tree_weight") * col("prediction")
        )
        self.texts = list(texts)
        self.features = [*texts, *numbers]
        self._max_bytes, self._compiled = max_bytes, None
        self._sizes = (
            dict.fromkeys(distinct_values(self.models, "model_id"), 0) | self._measure()
        )

    def in_turns(self) -> Iterator["Ensembles"]:
        """Yield groups of models that each fit one broadcast, destroying it after use."""
        for model_ids in _group_models_by_size(self._sizes, self._max_bytes):
            group = copy(self)
            in_group = col("model_id").isin(model_ids)
            group.models, group.nodes = self.models.where(in_group), self.nodes.where(
                in_group
            )
            group._sizes, group._compiled = {
                model_id: self._sizes[model_id] for model_id in model_ids
            }, None
            try:
                yield group
            finally:
                if group._compiled:
                    group._compiled.broadcast.destroy()

    @property
    def trees(self) -> DataFrame:
        """Each model's ``tree_no`` values with their 0-based ``position`` in the per-tree arrays."""
        position = (
            row_number().over(Window.partitionBy("model_id").orderBy("tree_no")) - 1
        )
        return (
            self.nodes.select("model_id", "tree_no")
            .distinct()
            .withColumn("position", position)
        )

    def pair(self, df: DataFrame) -> DataFrame:
        """Join each row to every model in its ``category``."""
        return df.join(self.models, "category")

    def with_margin(self, df: DataFrame, rounded: bool = True) -> DataFrame:
        """Add the ``margin`` predicted by each row's ``model_id``, or 0 if the model has no trees."""
        margin = zeroifnull(get("margin", 0))
        scored_df = self._with_reading(df, "margin", "double")
        return scored_df.withColumn(
            "margin", round_margin(margin) if rounded else margin
        )

    def with_running_margins(self, df: DataFrame) -> DataFrame:
        """Add ``running_margins``: the cumulative margin after each tree."""
        return self._with_reading(df, "running_margins", "double")

    def with_credits(self, df: DataFrame) -> DataFrame:
        """Add ``credits``: each feature's contribution to the margin along the decision paths.

        An extra trailing element holds the contribution of nodes with no split feature.
        """
        return self._with_reading(df, "credits", "double")

    def with_stops(self, df: DataFrame) -> DataFrame:
        """Add ``stops``: the row's terminal node in each tree, or -1 if the tree has no root."""
        return self._with_reading(df, "stops", "int")

    def sweepable_models(self) -> list[int]:
        """Return one group's model IDs that ``with_mean_errors`` supports (compiled, finite values)."""
        broadcast, _ = self._compiled = self._compiled or self._compile()
        compiled = broadcast.value.items() if len(self.features) > 1 else []
        return [
            model_id for model_id, trees in compiled if np.isfinite(trees.value).all()
        ]

    def with_mean_errors(
        self, df: DataFrame, feature: str, distribution: DataFrame
    ) -> DataFrame:
        """Add ``errors``: the mean squared error for labels 0 and 1 over all values of ``feature``.

        ``distribution`` holds each value's probability (``chance``) per model, with at most one row
        per bin the model distinguishes. A single pass over a row's trees covers all values.
        """
        broadcast, _ = self._compiled = self._compiled or self._compile()
        feature_index = self.features.index(feature)
        distribution = distribution.toArrow()
        probabilities = {}
        for model_id in distribution["model_id"].unique().to_pylist():
            model_distribution = distribution.filter(
                distribution["model_id"].to_numpy() == model_id
            )
            levels = broadcast.value[model_id].levels[feature_index]
            codes = tree_arrays.codes_of(
                levels, model_distribution[feature].combine_chunks()
            )
            probabilities[model_id] = np.bincount(
                codes, model_distribution["chance"].to_numpy()
            )
        other_cols = [
            column
            for name, column in zip(self.features, self._values())
            if name != feature
        ]
        return df.withColumn(
            "errors",
            _make_sweep_udf(broadcast, feature_index, probabilities)(
                "model_id", *other_cols
            ),
        )

    def _values(self) -> list[Column]:
        return [
            (
                fill_missing_text(name)
                if name in self.texts
                else fill_missing_number(name)
            ).alias(name)
            for name in self.features
        ]

    def _measure(self) -> dict[int, int]:
        """Return an upper bound in bytes per model, based on nodes times distinct split values."""
        splits_df = self.nodes.select(
            "*", posexplode_outer("left_values").alias("word_no", "word")
        )
        n_nodes = count_if(zeroifnull("word_no") == 0)
        n_codes = count_distinct(struct("feature", "threshold", "word")) + len(
            self.features
        )
        size = n_nodes * (n_codes + _BYTES_PER_NODE) + zeroifnull(
            F.sum(octet_length("word"))
        )
        unknown_feature = F.max(
            when(~col("feature").isin(self.features), col("feature"))
        )
        model_stats = sorted(
            splits_df.groupBy("model_id").agg(size, unknown_feature).collect()
        )
        for model_id, _, feature in model_stats:
            if feature is not None:
                raise ValueError(
                    f"model {model_id} tests {feature}, which is not a given feature"
                )
        return {model_id: n_bytes for model_id, n_bytes, _ in model_stats}

    def _compile(self) -> _CompiledModels:
        """Collect and compile models one at a time, skipping oversized ones, and broadcast them."""
        compiled, fallback_ids = {}, []
        for model_id, size in self._sizes.items():
            trees = None
            if 0 < size <= self._max_bytes:
                nodes = self.nodes.where(col("model_id") == model_id).toArrow()
                trees = compile_trees(nodes, self.features, self.texts)
            if trees:
                compiled[model_id] = trees
            elif size:
                fallback_ids.append(model_id)
        return _CompiledModels(
            self.nodes.sparkSession.sparkContext.broadcast(compiled), fallback_ids
        )

    def _with_reading(
        self, df: DataFrame, output_name: str, element_type: str
    ) -> DataFrame:
        model_id = col("model_id")
        if len(list(_group_models_by_size(self._sizes, self._max_bytes))) > 1:
            df, scored_dfs = stage(df, "model_id"), []
            for group in self.in_turns():
                group_df = df.where(model_id.isin(list(group._sizes)))
                scored_dfs.append(
                    stage(group._with_reading(group_df, output_name, element_type))
                )
            return union_sources(scored_dfs)

        broadcast, fallback_ids = self._compiled = self._compiled or self._compile()
        feature_cols = self._values()
        output_col = _make_model_udf(broadcast, output_name, element_type)(
            model_id, *feature_cols
        )
        scored_dfs = [
            df.where(~model_id.isin(fallback_ids)).withColumn(output_name, output_col)
        ]
        if fallback_ids:
            join_keys = ["model_id", "profile"]
            keyed_df = df.where(model_id.isin(fallback_ids)).withColumn(
                "profile", struct(*feature_cols)
            )
            profiles_df = keyed_df.select(*join_keys).distinct()
            outputs_df = evaluate_with_joins(
                profiles_df, self.trees, self.nodes, output_name, self.texts
            )
            scored_dfs.append(keyed_df.join(outputs_df, join_keys))
        return union_sources(scored_dfs)


def _group_models_by_size(sizes: dict[int, int], max_bytes: int) -> Iterator[list[int]]:
    """Yield groups of model IDs whose broadcast fits in ``max_bytes``; always at least one group."""
    group, group_bytes = [], 0
    for model_id, size in sizes.items():
        size = size if size <= max_bytes else 0
        if group_bytes + size > max_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(model_id)
        group_bytes += size
    yield group


def _make_model_udf(models: Broadcast, output_name: str, element_type: str):
    @arrow_udf(f"array<{element_type}>")
    def evaluate(model_ids: pa.Array, *columns: pa.Array) -> pa.Array:
        return tree_arrays.evaluate_batch(models.value, output_name, model_ids, columns)

    # Prevent the optimizer from inlining the UDF into filters, which would score each row twice.
    return evaluate.asNondeterministic()


def _make_sweep_udf(
    models: Broadcast, feature_index: int, probabilities: dict[int, np.ndarray]
):
    @arrow_udf("array<double>")
    def compute_errors(model_ids: pa.Array, *other_cols: pa.Array) -> pa.Array:
        ids = model_ids.to_numpy()
        errors = np.zeros((len(model_ids), 2))
        for model_id in np.unique(ids):
            row_indices, trees = np.flatnonzero(ids == model_id), models.value[model_id]
            model_cols = [column.take(row_indices) for column in other_cols]
            errors[row_indices] = tree_arrays.mean_squared_errors(
                trees, feature_index, probabilities[model_id], model_cols
            )
        return pa.ListArray.from_arrays(
            np.arange(len(ids) + 1, dtype=np.int32) * 2, errors.ravel()
        )

    return compute_errors.asNondeterministic()
