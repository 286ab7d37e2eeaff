"""Fit an MLlib model from a size-limited histogram, training all trees in a single job."""

import json
from collections.abc import Iterator
from dataclasses import asdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, when

from buyerlens.operators import tree_growth
from buyerlens.operators.binning import FeatureBins, get_bin_columns
from buyerlens.operators.metrics import CLASSES
from buyerlens.settings import Boosting
from buyerlens.sources import files
from buyerlens.sources.workspace import new_workspace

cloudpickle.register_pickle_by_value(tree_growth)

# A task holds one entry per histogram cell and feature, and one counter per bin and node of a tree
# level. These limits cap its memory use at about 1 GB.
MAX_ENTRIES, MAX_COUNTERS = 10_000_000, 4_000_000

_NODES_SCHEMA = (
    "node_no long, n_rows double, sums double, squares double, prediction double, slot long, "
    "test double, gain double, left_no long, right_no long, tree_no long"
)


def fits_single_task(
    n_cells: int, n_rows: int, bins: FeatureBins, boosting: Boosting
) -> bool:
    """Check whether a histogram of ``n_cells`` covering ``n_rows`` fits the single-task limits."""
    n_bins = sum(
        len(values) + 1 for values in (*bins.words.values(), *bins.bounds.values())
    )
    max_level_nodes = min(
        2 ** (boosting.max_depth - 1), n_rows // boosting.min_instances, n_cells
    )
    return (
        n_cells * len(bins.features) <= MAX_ENTRIES
        and max_level_nodes * n_bins <= MAX_COUNTERS
    )


def fit_histogram(
    histogram: DataFrame,
    bins: FeatureBins,
    boosting: Boosting,
    classifier: GBTClassifier,
) -> GBTClassificationModel:
    """Fit a model for ``classifier`` on binned rows with ``positives`` and ``negatives`` counts.

    MLlib only accepts prebuilt trees as a saved model, so they are written to shared storage and
    loaded back.
    """
    spark = histogram.sparkSession
    n_trees = boosting.max_iter
    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    size_metadata = {"numFeatures": len(bins.slots), "numTrees": n_trees}
    model_metadata = _metadata(
        spark, "classification.GBTClassificationModel", classifier.uid, params
    )
    tree_metadata = _metadata(
        spark, "regression.DecisionTreeRegressionModel", "tree", {}
    )
    weights_df = spark.range(n_trees, numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(json.dumps(tree_metadata)).alias("metadata"),
        when(col("id") == 0, 1.0).otherwise(tree_growth.STEP_SIZE).alias("weights"),
    )
    model_dir = new_workspace(spark, "trees")
    try:
        _to_mllib_nodes(_grown_nodes(histogram, bins, boosting), bins).write.parquet(
            f"{model_dir}/data"
        )
        weights_df.write.parquet(f"{model_dir}/treesMetadata")
        files.write_text(
            spark,
            f"{model_dir}/metadata/part-00000",
            json.dumps(model_metadata | size_metadata),
        )
        return GBTClassificationModel.load(model_dir)
    finally:
        files.remove_folder(spark, model_dir)


def _grown_nodes(
    histogram: DataFrame, bins: FeatureBins, boosting: Boosting
) -> DataFrame:
    vocab_sizes = [len(vocab) for vocab in bins.words.values()]
    settings = SimpleNamespace(**asdict(boosting))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *bin_codes, positives, negatives = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        trees = tree_growth.fit_boosted_trees(
            np.array(bin_codes), positives, negatives, vocab_sizes, settings
        )
        yield from map(pa.record_batch, trees)

    bin_cols = [histogram[name].cast("int") for name in get_bin_columns(histogram)]
    # Sorting speeds up counting because adjacent cells tend to fall into the same nodes.
    sorted_df = histogram.repartition(1).sortWithinPartitions(*bin_cols)
    return sorted_df.select(*bin_cols, *CLASSES).mapInArrow(
        fit_partition, _NODES_SCHEMA
    )


def _to_mllib_nodes(nodes_df: DataFrame, bins: FeatureBins) -> DataFrame:
    """Convert nodes to MLlib's saved schema. Each text value is a binary categorical feature."""
    feature_index = col("slot").cast("int")
    n_rows = col("n_rows")
    is_categorical = feature_index.between(0, len(bins.slots) - len(bins.bounds) - 1)
    split_values = when(feature_index >= 0, array("test")).otherwise(array())
    split = struct(
        feature_index.alias("featureIndex"),
        split_values.alias("leftCategoriesOrThreshold"),
        when(is_categorical, 2).otherwise(-1).alias("numCategories"),
    )
    node = struct(
        col("node_no").cast("int").alias("id"),
        "prediction",
        (col("squares") / n_rows - col("prediction") ** 2).alias("impurity"),
        array("n_rows", "sums", "squares").alias("impurityStats"),
        n_rows.cast("long").alias("rawCount"),
        "gain",
        col("left_no").cast("int").alias("leftChild"),
        col("right_no").cast("int").alias("rightChild"),
        split.alias("split"),
    )
    return nodes_df.select(
        col("tree_no").cast("int").alias("treeID"), node.alias("nodeData")
    )


def _metadata(spark: SparkSession, kind: str, uid: str, params: dict) -> dict:
    identifiers = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": uid,
        "sparkVersion": spark.version,
    }
    return identifiers | {"timestamp": 0, "paramMap": params, "defaultParamMap": {}}
