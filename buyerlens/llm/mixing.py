"""Mix sources to target weights using hierarchical token budget allocation.

The hierarchy is domain > language > source, with sources as the leaves. A node's budget is split
among its children by weight. Budget beyond a child's capacity is redistributed to its siblings, and
only budget beyond their combined capacity goes to the parent's siblings. Each leaf then samples its
documents in a new seeded order per epoch until its budget is exhausted.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    create_map,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from buyerlens.functions.values import fill_missing_text
from buyerlens.llm.batches import text_or_empty
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.sources.workspace import Scratch, stage

LEVELS = ("domain", "lang", "source")
_LEAF_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for the target data mixture.

    ``domains`` maps a source to its domain; unlisted sources use ``default_domain``. ``weights``
    maps a level to its node weights, which are relative among siblings. Weights default to 1, and 0
    excludes a node. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the input
    tokens. No document is sampled more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        values = [*weights, self.corpus_share, self.total_tokens or 0]
        if not all(math.isfinite(value) and value >= 0 for value in values):
            raise ValueError(
                f"weights and budget must be finite and not negative: {self}"
            )
        if self.max_epochs < 1 or not set(self.weights) <= set(LEVELS):
            raise ValueError(
                f"a recipe needs an epoch, and its levels are {LEVELS}: {self}"
            )


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a tokenizer-free token count."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    """Return ``n_tokens``, ``budget`` and the sampling cutoff for each leaf.

    A leaf is read ``full_epochs`` times, followed by the documents with a sampling key up to
    ``last_draw``, if any. The cutoff selects the prefix whose total ``token_count`` is closest to
    the budget. Null or negative counts are treated as 0.
    """
    with Scratch(docs.sparkSession) as scratch:
        size = greatest(token_count.cast("long"), lit(0)).alias("size")
        doc_sizes = stage(docs.select("doc_id", *_leaf_key_columns(), size))
        agg_exprs = count("*").alias("n_docs"), F.sum("size").alias("n_tokens")
        leaf_totals = doc_sizes.groupBy(*_LEAF_KEYS).agg(*agg_exprs)
        leaves = stage(_allocate_budgets(stage(leaf_totals), config))
        return scratch.keep(
            leaves.join(
                _find_last_epoch_cutoffs(doc_sizes, leaves, config.seed),
                _LEAF_KEYS,
                "left",
            )
        )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sample, with its ``domain``, zero-based ``epoch`` and input ``row``.

    ``token_count`` gives the tokens per row and defaults to the word count. A null language or
    source is treated as ``unknown``. Documents are never truncated, so a leaf can miss its budget by
    up to half a document. Empty or null texts use no budget and follow the normal sampling order.
    Within a leaf, rows with the same ID (including null) are sampled together. If the corpus cannot
    fill the budget, every document with a positive weight is used ``max_epochs`` times, unless its
    leaf has no tokens. Other columns pass through regardless of name. Empty input gives empty output.
    """
    plan = plan_mixture(
        docs, config, word_count() if token_count is None else token_count
    )
    rows = docs.select("doc_id", *_leaf_key_columns(), struct("*").alias("row"))
    in_last_epoch = (_sampling_key(config.seed) <= col("last_draw")).eqNullSafe(True)
    n_epochs = col("full_epochs") + in_last_epoch.cast("int")
    epochs = posexplode(array_repeat(lit(True), n_epochs)).alias("epoch", "used")
    return (
        rows.join(broadcast_if_small(plan), _LEAF_KEYS)
        .select("domain", epochs, "row")
        .drop("used")
    )


def _allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget top-down, capping each node at the total capacity of its leaves."""
    leaves = leaves.withColumn(
        "domain", _lookup_with_default(config.domains, "source", config.default_domain)
    )
    weights = {
        level: _lookup_with_default(config.weights.get(level, {}), level, 1.0)
        for level in LEVELS
    }
    is_included = least(*weights.values()) > 0
    capacity = F.sum(when(is_included, col("n_tokens") * config.max_epochs)).alias(
        "capacity"
    )

    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = config.corpus_share * (
            leaves.agg(F.sum("n_tokens")).collect()[0][0] or 0
        )
    allocations = None
    for depth, level in enumerate(LEVELS):
        parent_keys = list(LEVELS[:depth])
        nodes = (
            leaves.groupBy(*parent_keys, level).agg(capacity).where(col("capacity") > 0)
        )
        nodes = (
            nodes.join(allocations, parent_keys)
            if parent_keys
            else nodes.withColumn("budget", lit(total_budget))
        )
        allocations = _allocate_level_budgets(
            nodes.withColumn("weight", weights[level]), parent_keys, level
        )

    budget = zeroifnull(F.round("budget").cast("long"))
    leaves = leaves.join(allocations, list(LEVELS), "left").withColumn("budget", budget)
    return leaves.withColumn(
        "full_epochs", expr("int(budget div greatest(n_tokens, 1))")
    )


def _allocate_level_budgets(
    nodes: DataFrame, parent_keys: list[str], level: str
) -> DataFrame:
    """Split each parent's ``budget`` by ``weight``, capping each child at its ``capacity``.

    Uses water-filling: children saturate in order of capacity per unit weight. Each child's
    candidate rate is the remaining budget per unit of remaining weight, assuming all earlier
    children are saturated. The largest candidate is the actual allocation rate.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    capacity_per_weight = col("capacity") / col("weight")
    remaining_budget = col("budget") - _exclusive_cumsum(
        "capacity", sibling_window.orderBy(capacity_per_weight, level)
    )
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(capacity_per_weight.desc(), desc(level))
    )
    node_rates = nodes.withColumn("rate", remaining_budget / remaining_weight)
    allocation = col("weight") * F.max("rate").over(sibling_window)
    return node_rates.select(
        *parent_keys, level, least("capacity", allocation).alias("budget")
    )


def _find_last_epoch_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Find the sampling key cutoff for each leaf's last epoch without sorting the whole leaf.

    The sizes of a leaf's n documents are aggregated into about sqrt(n) bins by sampling key, and
    only the bin containing the cutoff is sorted.
    """
    remaining_budget = col("budget") - col("full_epochs") * col("n_tokens")
    shift = 63 - floor(log2("n_docs") / 2).cast("int")
    partial_epochs = leaves.select(
        *_LEAF_KEYS,
        "full_epochs",
        remaining_budget.alias("unspent"),
        shift.alias("shift"),
    )
    candidates = doc_sizes.join(
        broadcast_if_small(partial_epochs.where(col("unspent") > 0)), _LEAF_KEYS
    )
    candidates = candidates.withColumn("draw", _sampling_key(seed)).withColumn(
        "bin", expr("draw >> shift")
    )

    bins = candidates.groupBy(*_LEAF_KEYS, "unspent", "bin").agg(
        F.sum("size").alias("size")
    )
    bin_budget = col("unspent") - _exclusive_cumsum(
        "size", Window.partitionBy(*_LEAF_KEYS).orderBy("bin")
    )
    bins = bins.withColumn("room", bin_budget).where(
        col("room").between(1, col("size"))
    )

    cutoff_bin_docs = candidates.join(
        broadcast_if_small(bins.select(*_LEAF_KEYS, "bin", "room")),
        [*_LEAF_KEYS, "bin"],
    )
    key_sizes = cutoff_bin_docs.groupBy(*_LEAF_KEYS, "room", "draw").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        _exclusive_cumsum("size", Window.partitionBy(*_LEAF_KEYS).orderBy("draw"))
        + col("size") / 2
    )
    last_sampled_key = F.max(when(col("middle") <= col("room"), col("draw")))
    cutoff = coalesce(last_sampled_key, F.min("draw") - 1).alias("last_draw")
    return key_sizes.withColumn("middle", midpoint).groupBy(*_LEAF_KEYS).agg(cutoff)


def _sampling_key(seed: int) -> Column:
    """Return a seeded hash in [0, 2**63) that orders documents within their leaf's last epoch."""
    return shiftrightunsigned(xxhash64(lit(seed), "full_epochs", "doc_id"), 1)


def _exclusive_cumsum(col_name: str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _leaf_key_columns() -> list[Column]:
    return [fill_missing_text(name).alias(name) for name in _LEAF_KEYS]


def _lookup_with_default(
    mapping: Mapping, key_col: str, default: str | float
) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return coalesce(try_element_at(lookup_map, col(key_col)), lit(default))
