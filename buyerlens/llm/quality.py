"""Document quality classifier using boosted trees trained only on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from buyerlens.llm.batches import list_array, map_texts
from buyerlens.llm.document_statistics import (
    STATISTIC_NAMES,
    compute_document_statistics,
)
from buyerlens.llm.histogram_trees import FlatTrees, TreeSettings, fit_trees

# Inclusive threshold that favours recall: dropping a good document costs more than keeping a bad one.
MIN_QUALITY_SCORE = 0.3

N_FOLDS = 5


def is_held_out() -> Column:
    """Flag the 20% holdout split excluded from training, based on the CRC-32 of the ID string."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: TreeSettings = TreeSettings(),
) -> FlatTrees:
    """Fit a model of ``labels.quality`` on a pseudo-random sample of up to ``max_examples`` documents.

    Features are computed on the executors, so no text is collected to the driver. Labels that are
    held out, are not 0 or 1, conflict or have no matching document are ignored, and rows are
    deduplicated. With no valid labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample_key = xxhash64("doc_id")
    sampled_labels = broadcast(valid_labels.orderBy(sample_key).limit(max_examples))
    features_col = map_texts(_compute_feature_vectors, "array<float>", "text").alias(
        "statistics"
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = examples.select("doc_id", "label", features_col).distinct()
    table = examples.orderBy(sample_key, "statistics").limit(max_examples).toArrow()
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    return fit_trees(features, table["label"].to_numpy(), settings)


def quality_score(model: FlatTrees, text: Column | str = "text") -> Column:
    """Predict the probability that the full text is high quality. Null text is treated as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_document_statistics(texts)))

    return map_texts(score_batch, "double", text)


def drop_low_quality(
    docs: DataFrame, model: FlatTrees, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, with all columns unchanged.

    Duplicate rows are all kept or all dropped. Empty input returns an empty DataFrame.
    """
    return docs.where(quality_score(model) >= min_score)


def _compute_feature_vectors(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1) * len(STATISTIC_NAMES)
    return list_array(compute_document_statistics(texts).ravel(), offsets)
