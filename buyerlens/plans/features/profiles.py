"""Feature encoding, profiling and drift jobs for the training window and subsequent days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from buyerlens.functions.values import fill_missing_number, tagged_structs
from buyerlens.operators.drift import compute_feature_psi
from buyerlens.operators.examples import get_distinct_examples, split_features_by_type
from buyerlens.operators.features import VectorEncoding, approx_bin_edges
from buyerlens.operators.metrics import CLASSES, compute_exact_auc, if_both_classes
from buyerlens.settings import (
    CATEGORIES,
    FEATURES,
    NUMERIC_FEATURES,
    REGION,
    Boosting,
    Lookback,
)
from buyerlens.sources.snapshots import read_days, read_snapshots, read_window


def assemble_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = Lookback(),
    features: Sequence[str] = FEATURES,
    region: str = REGION,
) -> DataFrame:
    """Fit the encoding on the window and transform the next day's profiles into feature vectors."""
    encoding = VectorEncoding.learn(
        read_window(spark, data_dir, lookback, region), features
    )
    return encoding.apply(
        read_days(spark, data_dir, [lookback.next_day], region), keep=["user_id"]
    )


def feature_bin_edges(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = Lookback(),
    features: Sequence[str] = NUMERIC_FEATURES,
    bins: int = Boosting.max_bins,
    region: str = REGION,
) -> DataFrame:
    """Report missing values and quantile bin edges for each numeric feature in the window."""
    snapshots = read_window(spark, data_dir, lookback, region)
    return approx_bin_edges(snapshots, features, bins)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = Lookback(),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Measure each feature's drift (PSI) from the training window, per region and later day."""
    return compute_feature_psi(read_snapshots(spark, data_dir), lookback, features)


def single_feature_auc(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = Lookback(),
    categories: Sequence[str] = CATEGORIES,
    features: Sequence[str] = FEATURES,
    region: str = REGION,
) -> DataFrame:
    """Compute each numeric feature's univariate ROC AUC in the window, with missing values as 0.

    A model that cannot outperform the best single feature is not worth serving, and an AUC near 0
    or 1 suggests label leakage.
    """
    snapshots = read_window(spark, data_dir, lookback, region)
    _, numeric_features = split_features_by_type(snapshots, features)
    scores = tagged_structs(
        "feature",
        {name: {"value": fill_missing_number(name)} for name in numeric_features},
    )
    examples = get_distinct_examples(snapshots, categories, features)
    keys = ["category", "feature"]
    auc_metrics = compute_exact_auc(
        examples.select("category", "label", inline(scores)), keys, "value"
    )
    return auc_metrics.select(*keys, *CLASSES, if_both_classes("roc_auc"))
