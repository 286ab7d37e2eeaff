"""Fit and apply gradient-boosted trees as MLlib models.

Trees use only binned features, so examples with the same bins and label always have the same margin
and gradient. They are therefore pre-aggregated into a histogram of weighted *cells*, whose size is
bounded by the bins regardless of the number of examples.

Boosting makes one pass over the cells per tree level, about 2,500 for the default model. MLlib
launches a job with a shuffle for each pass, which is only worthwhile for a large histogram. If the
measured size is within the limits of ``histogram_fit``, all trees are fitted in a single job.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from buyerlens.functions.labels import class_counts, is_valid_label
from buyerlens.functions.logistic import margin_to_probability
from buyerlens.functions.values import quoted, tagged_structs
from buyerlens.operators.binning import (
    FeatureBins,
    get_bin_columns,
    split_pipeline_at_binning,
)
from buyerlens.operators.histogram_fit import fit_histogram, fits_single_task
from buyerlens.operators.layout import broadcast_if_small, get_task_slots
from buyerlens.operators.metrics import (
    CLASSES,
    compute_auc_from_curve,
    build_curve_from_counts,
    if_both_classes,
)
from buyerlens.settings import DECISION_THRESHOLD, Boosting
from buyerlens.sources.workspace import Scratch, checkpoint

AGGREGATION_MEMORY_MB = 2048

# Below this many cells per task, scheduling overhead exceeds aggregation time.
_MIN_CELLS_PER_TASK = 8_000

# Each task holds one integer per cell and feature vector slot in memory.
_MAX_SLOTS_PER_TASK = 20_000_000

# Caching node IDs between tree levels adds jobs, so it is only worthwhile for large tasks.
_CELLS_PER_TASK_FOR_NODE_CACHE = 500_000

# A model with fewer nodes fits in the CPU cache and gains nothing from sorted input.
_NODES_WORTH_ARRANGING = 5_000

# Trees read dense vectors faster than sparse ones, but wide vectors are too slow to densify.
_MAX_DENSE_SLOTS = 1_000


class InsufficientTrainingDataError(Exception):
    """Raised when no model can be fitted to the examples. Jobs skip the task instead of failing."""


@dataclass(frozen=True)
class BinnedExamples:
    """A ``histogram`` of class counts per combination of ``bins``, with its ``encoder`` stages.

    The ``n_train`` training rows have ``n_combinations`` distinct bin combinations and ``n_cells``
    distinct (combination, label) pairs.
    """

    bins: FeatureBins
    encoder: list[Transformer]
    histogram: DataFrame
    n_train: int
    n_combinations: int
    n_cells: int
    has_validation: bool
    max_bins: int

    @property
    def n_tasks(self) -> int:
        task_slots = get_task_slots(self.histogram.sparkSession)
        target = min(math.ceil(self.n_cells / _MIN_CELLS_PER_TASK), task_slots)
        return max(
            target, math.ceil(self.n_cells * len(self.bins.slots) / _MAX_SLOTS_PER_TASK)
        )

    @cached_property
    def cells(self) -> DataFrame:
        """The histogram in MLlib input format: one ``weight`` per ``label`` and feature vector."""
        weights = {1: {"weight": col("positives")}, 0: {"weight": col("negatives")}}
        cells = self.histogram.select("*", inline(tagged_structs("label", weights)))
        cells, keys = cells.where("weight > 0"), [
            "held_out",
            "label",
            *get_bin_columns(cells),
        ]
        if self.n_cells < self.max_bins:
            # MLlib needs at least as many rows as a feature has categories. Padding with
            # zero-weight copies does not affect the fit.
            cells = cells.unionByName(cells.withColumn("weight", lit(0)))
        partitioned = self.bins.mark_ordered(cells).repartition(self.n_tasks, *keys)
        _, vectorizer = split_pipeline_at_binning(PipelineModel(self.encoder))
        vectors = vectorizer.transform(partitioned.sortWithinPartitions(*keys))
        return checkpoint(vectors.select("held_out", "label", "features", "weight"))


def bin_examples(
    train: DataFrame,
    features: Sequence[str],
    boosting: Boosting = Boosting(),
    validation: DataFrame | None = None,
) -> BinnedExamples:
    """Fit the bins on ``train`` only and aggregate the examples into cells.

    The result can be reused by fits with the same or a larger ``min_instances``. Passing
    ``validation`` enables early stopping.
    """
    bins = FeatureBins.learn(train, features, boosting)
    binners = bins.stages()
    df = train.select("label", *bins.features, lit(False).alias("held_out"))
    if validation is not None:
        df = df.unionByName(
            validation.withColumn("held_out", lit(True)).select(df.columns)
        )

    label = when(is_valid_label(), col("label")).otherwise(
        raise_error("labels must be 0 or 1")
    )
    binned = PipelineModel(binners).transform(df.withColumn("label", label))
    histogram = checkpoint(
        binned.groupBy("held_out", *get_bin_columns(binned)).agg(*class_counts())
    )
    counts = histogram.where("not held_out").agg(
        sum(F.sum(name) for name in CLASSES).alias("n_train"),
        count("*").alias("n_combinations"),
        sum(count_if(col(name) > 0) for name in CLASSES).alias("n_cells"),
    )
    (counts,) = counts.collect()
    if not counts.n_train:
        raise InsufficientTrainingDataError("there are no training rows")
    return BinnedExamples(
        bins=bins,
        encoder=[*binners, *bins.vector_stages(binned)],
        histogram=histogram,
        has_validation=validation is not None,
        max_bins=boosting.max_bins,
        **counts.asDict(),
    )


def fit_trees(binned: BinnedExamples, boosting: Boosting = Boosting()) -> PipelineModel:
    """Fit a model that scores raw profiles and can be loaded with plain ``PipelineModel.load``.

    With validation data, boosting stops at the first tree that does not reduce validation loss.
    """
    # Weights are integer row counts, so subtracting 0.5 guards the limit against rounding error.
    min_weight_fraction = (boosting.min_instances - 0.5) / binned.n_train
    can_split = min_weight_fraction < 0.5
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=boosting.max_iter,
        maxDepth=boosting.max_depth if can_split else 0,
        maxBins=boosting.max_bins,
        minWeightFractionPerNode=min_weight_fraction if can_split else 0.0,
        maxMemoryInMB=AGGREGATION_MEMORY_MB,
        cacheNodeIds=binned.n_cells // binned.n_tasks >= _CELLS_PER_TASK_FOR_NODE_CACHE,
        seed=boosting.seed,
    )
    if binned.has_validation:
        classifier.setParams(validationIndicatorCol="held_out", validationTol=0.0)
    elif fits_single_task(binned.n_combinations, binned.n_train, binned.bins, boosting):
        trees = fit_histogram(binned.histogram, binned.bins, boosting, classifier)
        return PipelineModel([*binned.encoder, trees])
    return PipelineModel([*binned.encoder, classifier.fit(binned.cells)])


def fit_model(
    train: DataFrame, features: Sequence[str], boosting: Boosting = Boosting()
) -> PipelineModel:
    """Fit a model on a ``label`` of 0 or 1. Rows with missing or unseen values are kept."""
    with Scratch(train.sparkSession):
        return fit_trees(bin_examples(train, features, boosting), boosting)


def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction``; all are null if ``model`` is None."""
    if model is None:
        scored = df.withColumn("margin", lit(None).cast("double"))
    else:
        margin = vector_to_array(col("rawPrediction"))[1].alias("margin")
        scored = model.transform(df).select(*map(quoted, df.columns), margin)
    return _add_prediction(scored)


def score_by_cell(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Score materialized rows like ``score``, but eagerly and only once per bin combination."""
    if model is None:
        return score(None, df)
    binner, scorer = split_pipeline_at_binning(model)
    binned = binner.transform(df)
    bin_cols = get_bin_columns(binned)
    margins = _score_cells(scorer, binned.select(*bin_cols).distinct()).select(
        *bin_cols, "margin"
    )
    scored = binned.join(broadcast_if_small(margins), bin_cols, "left")
    return _add_prediction(scored.select(*map(quoted, df.columns), "margin"))


def compute_model_curve(
    model: PipelineModel, examples: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the model's exact curve for each group of examples, scoring each cell once."""
    binner, scorer = split_pipeline_at_binning(model)
    binned = binner.transform(examples)
    count_exprs = count("*").alias("n_rows"), *class_counts()
    cells = binned.groupBy(*keys, *get_bin_columns(binned)).agg(*count_exprs)
    score_counts = (
        _score_cells(scorer, cells)
        .groupBy(*keys, col("probability").alias("score"))
        .agg(*[F.sum(name).alias(name) for name in ("n_rows", *CLASSES)])
    )
    return build_curve_from_counts(score_counts, keys)


def compute_roc_auc(model: PipelineModel, examples: DataFrame) -> float | None:
    """Return the model's exact ROC AUC, or None if either class is missing from the examples."""
    auc_df = compute_auc_from_curve(compute_model_curve(model, examples), keys=[])
    return auc_df.select(if_both_classes("roc_auc")).first().roc_auc


def compute_staged_log_losses(
    model: PipelineModel, binned: BinnedExamples, held_out: bool
) -> list[float]:
    """Return the mean training or validation log loss after each boosting iteration."""
    cells = binned.cells.where(col("held_out") == held_out)
    # MLlib reports the deviance, which is twice the log loss.
    return [deviance / 2 for deviance in model.stages[-1].evaluateEachIteration(cells)]


def _score_cells(scorer: PipelineModel, cells: DataFrame) -> DataFrame:
    """Score cells, repartitioning across all cores if the model is large.

    Cells are small but CPU-intensive to score with a large model. Cells with the same bins share
    one tree traversal, and sorting makes adjacent rows follow nearly the same paths.
    """
    *vectorizers, trees = scorer.stages
    if trees.totalNumNodes < _NODES_WORTH_ARRANGING:
        return score(scorer, cells)
    bin_cols = get_bin_columns(cells)
    grouped = cells.groupBy(*bin_cols).agg(
        collect_list(struct(*cells.columns)).alias("_cells")
    )
    partitioned = grouped.repartitionByRange(
        get_task_slots(cells.sparkSession), *bin_cols
    )
    vectors = PipelineModel(vectorizers).transform(
        checkpoint(partitioned.sortWithinPartitions(*bin_cols))
    )
    features = col("features")
    if trees.numFeatures <= _MAX_DENSE_SLOTS:
        features = array_to_vector(vector_to_array(features))
    scored = score(
        PipelineModel([trees]), vectors.select("_cells", features.alias("features"))
    )
    return scored.select(inline("_cells"), "margin", "probability", "prediction")


def _add_prediction(scored: DataFrame) -> DataFrame:
    scored = scored.withColumn("probability", margin_to_probability(col("margin")))
    return scored.withColumn(
        "prediction", (col("probability") > DECISION_THRESHOLD).cast("int")
    )
