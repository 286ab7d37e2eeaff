"""Evaluate stored models on new data: staged loss, feature contributions and feature importance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_size,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    get,
    isnull,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from buyerlens.functions.labels import class_counts
from buyerlens.functions.logistic import (
    margin_to_probability,
    round_margin,
    signed_label,
    softplus,
)
from buyerlens.functions.values import fill_missing_number, fill_missing_text
from buyerlens.operators.ensembles import Ensembles
from buyerlens.operators.layout import broadcast_if_small, get_task_slots
from buyerlens.operators.metrics import CLASSES
from buyerlens.operators.unions import union_sources
from buyerlens.sources.workspace import Scratch, checkpoint


def compute_staged_loss(examples: DataFrame, ensembles: Ensembles) -> DataFrame:
    """Compute each model's ``log_loss`` and ``n_errors`` using the trees up to each ``tree_no``."""
    margin = col("margin")
    is_misclassified = (round_margin(margin) > 0) != (col("label") == 1)
    return (
        ensembles.with_running_margins(ensembles.pair(examples))
        .select(
            "model_id",
            "label",
            posexplode("running_margins").alias("position", "margin"),
        )
        .groupBy("model_id", "position")
        .agg(
            avg(softplus(-2 * signed_label() * margin)).alias("log_loss"),
            count_if(is_misclassified).alias("n_errors"),
        )
        .join(ensembles.trees, ["model_id", "position"])
        .select("model_id", "tree_no", "log_loss", "n_errors")
    )


def explain_margins(profiles: DataFrame, ensembles: Ensembles) -> DataFrame:
    """Decompose the ``margin`` per model and profile into ``base`` and ``from_<feature>`` terms.

    The base is the sum of the root node values. Each step down a tree attributes the change in node
    value to the split feature.
    """
    roots = ensembles.nodes.where(col("node_no") == 0)
    base_values = broadcast_if_small(
        roots.groupBy("model_id").agg(F.sum("value").alias("base"))
    )
    terms = {"base": zeroifnull("base")} | {
        f"from_{name}": zeroifnull(get("credits", index))
        for index, name in enumerate(ensembles.features)
    }
    unattributed = zeroifnull(get("credits", len(ensembles.features)))
    output_cols = {"margin": sum(terms.values(), unattributed)} | terms
    contributions = ensembles.with_credits(
        ensembles.pair(profiles).join(base_values, "model_id", "left")
    )
    rounded_cols = [
        round_margin(column).alias(name) for name, column in output_cols.items()
    ]
    return contributions.select("model_id", "user_id", *rounded_cols)


def compute_permutation_errors(examples: DataFrame, ensembles: Ensembles) -> DataFrame:
    """Compute each model's ``brier`` score and its exact mean over all permutations of each feature.

    Under a random permutation, a row receives each value with probability equal to its relative
    frequency. A model cannot distinguish values that satisfy the same split conditions, so values
    are bucketed accordingly and rows are aggregated into one cell per combination of buckets. Each
    cell's error is then averaged over the permuted feature's buckets. Labels must be 0 or 1.
    """
    features = ensembles.features
    with Scratch(examples.sparkSession) as scratch:
        batch_errors = [
            checkpoint(_compute_mean_errors(examples, batch))
            for batch in ensembles.in_turns()
        ]
        errors = scratch.keep(union_sources(batch_errors))
    return (
        errors.where(isnull("feature"))
        .withColumn("feature", explode(lit(features)))
        .withColumnRenamed("error", "brier")
        .join(errors, ["model_id", "feature"], "left")
        .withColumn("shuffled_brier", coalesce("error", "brier"))
        .drop("error")
    )


def _compute_mean_errors(examples: DataFrame, ensembles: Ensembles) -> DataFrame:
    """Compute each model's baseline ``error`` and its error with each ``feature`` permuted.

    The baseline has a null ``feature``. Features that cannot affect the error are skipped.
    """
    features = ensembles.features
    class_sums = [F.sum(name).alias(name) for name in CLASSES]
    paired = ensembles.pair(examples).join(
        broadcast_if_small(_collect_split_values(ensembles)), "model_id", "left"
    )
    buckets = [
        _representative_value(name, name in ensembles.texts).alias(name)
        for name in features
    ]
    cells = checkpoint(paired.groupBy("model_id", *buckets).agg(*class_counts()))
    n_rows = F.sum(col("positives") + col("negatives"))
    totals = broadcast_if_small(cells.groupBy("model_id").agg(n_rows.alias("total")))
    is_sweepable = col("model_id").isin(ensembles.sweepable_models())
    n_partitions = get_task_slots(examples.sparkSession)

    baseline_cols = {"feature": lit(None).cast("string"), "chance": lit(1.0)}
    variants = [cells.withColumns(baseline_cols)]
    sweep_errors = []
    for name in features:
        marginals = (
            cells.groupBy("model_id", name)
            .agg(n_rows.alias("own"))
            .join(totals, "model_id")
        )
        marginals = marginals.select(
            "model_id", name, (col("own") / col("total")).alias("chance")
        )
        replacements = broadcast_if_small(
            marginals.where(col("chance") < 1).withColumn("feature", lit(name))
        )
        group_cols = cells.drop(name, *CLASSES).columns
        group_counts = (
            cells.join(replacements, "model_id", "left_semi")
            .groupBy(*group_cols)
            .agg(*class_sums)
        )
        group_counts = checkpoint(group_counts)
        # Models that do not support a sweep score one copy of each cell per bucket instead.
        variants.append(
            group_counts.where(~is_sweepable).join(replacements, "model_id")
        )
        repartitioned = group_counts.where(is_sweepable).repartition(
            n_partitions, *group_cols
        )
        mean_errors = ensembles.with_mean_errors(
            repartitioned, name, replacements.where(is_sweepable)
        )
        error = _weighted_error_sum(get("errors", 0), get("errors", 1))
        sweep_errors.append(
            mean_errors.select(
                "model_id", lit(name).alias("feature"), error.alias("error")
            )
        )

    probability = margin_to_probability(col("margin"))
    error = _weighted_error_sum(probability**2, (probability - 1) ** 2) * col("chance")
    scored = ensembles.with_margin(union_sources(variants), rounded=False)
    errors = union_sources([*sweep_errors, scored.withColumn("error", error)]).join(
        totals, "model_id"
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    mean = F.sum((col("error") / col("total")).cast("decimal(28, 26)")).cast("double")
    return errors.groupBy("model_id", "feature").agg(mean.alias("error"))


def _collect_split_values(ensembles: Ensembles) -> DataFrame:
    """Collect each model's sorted split thresholds or categories into ``tested_<feature>``."""
    splits = ensembles.nodes.withColumn("word", explode_outer("left_values"))
    value_cols = dict.fromkeys(ensembles.features, "threshold") | dict.fromkeys(
        ensembles.texts, "word"
    )
    split_values = {
        name: when(col("feature") == name, col(column))
        for name, column in value_cols.items()
    }
    return splits.groupBy("model_id").agg(
        *[
            sort_array(collect_set(value)).alias(f"tested_{name}")
            for name, value in split_values.items()
        ]
    )


def _representative_value(feature: str, is_text: bool) -> Column:
    """Map all values that satisfy the same splits in the row's model to one canonical value."""
    split_values = coalesce(f"tested_{feature}", array())
    if is_text:
        text = fill_missing_text(feature)
        sentinel = concat_ws("", array_max(split_values), lit("?"))
        return when(array_contains(split_values, text), text).otherwise(sentinel)
    thresholds = col(f"tested_{feature}")
    upper_bound = get(
        thresholds, _count_below(thresholds, fill_missing_number(feature))
    )
    return coalesce(upper_bound, lit(float("inf")))


def _count_below(sorted_values: Column, target: Column) -> Column:
    """Count the elements of a sorted array that are less than ``target``, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_values, candidate - 1) < target, candidate).otherwise(
            count
        )

    max_exponent = ceil(log2(array_size(sorted_values) + 1)).cast("int")
    return aggregate(sequence(max_exponent, lit(0)), lit(0), search_step)


def _weighted_error_sum(negative_error: Column, positive_error: Column) -> Column:
    return col("negatives") * negative_error + col("positives") * positive_error
