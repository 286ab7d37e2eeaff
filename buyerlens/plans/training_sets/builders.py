"""Jobs that build, rebalance and split training examples without fitting a model."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.copies import locate_copies
from buyerlens.operators.examples import get_latest_examples
from buyerlens.operators.splitting import split_by_user, split_with_ratio
from buyerlens.plans.training_sets.prepare import prepare_sets
from buyerlens.settings import (
    CATEGORIES,
    REGION,
    STRIDED_LOOKBACK,
    TEXT_FEATURES,
    Lookback,
    Method,
    Sampling,
    TrainingRun,
)
from buyerlens.sources import files
from buyerlens.sources.snapshots import read_window
from buyerlens.sources.tables import read_partitioned, read_table, replace_table
from buyerlens.sources.workspace import leaves_no_scratch, resolve_output_folder


def build_training_sets(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = Lookback(),
    categories: Sequence[str] = CATEGORIES,
    features: Sequence[str] = TEXT_FEATURES,
    sampling: Sampling = Sampling(),
    output: str | None = None,
) -> DataFrame:
    """Deduplicate a lookback window, rebalance it by its class ratio, and write the splits."""
    run = TrainingRun(lookback, categories, features, sampling)
    return write_sets(spark, data_dir, run, output)


def build_strided_training_sets(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = STRIDED_LOOKBACK,
    categories: Sequence[str] = CATEGORIES,
    features: Sequence[str] = TEXT_FEATURES,
    sampling: Sampling = Sampling(),
    output: str | None = None,
) -> DataFrame:
    """Write splits from a strided window (every third day by default) without deduplicating.

    Negatives are downsampled based on the latest day's positive rate.
    """
    run = TrainingRun(lookback, categories, features, sampling, method=Method.EVERY_ROW)
    return write_sets(spark, data_dir, run, output)


@leaves_no_scratch
def write_sets(
    spark: SparkSession, data_dir: str, run: TrainingRun, output: str | None = None
) -> DataFrame:
    """Write examples to ``<output>/sets/starting_day=/category=/split=`` and read them back.

    Negatives removed by downsampling are written to ``split=dropped``. Existing splits for the same
    category and day are overwritten. Categories with no examples are skipped.
    """
    output = resolve_output_folder(spark, output, "training-sets")
    root = f"{output}/sets/starting_day={run.day}"
    partition_cols = ["category", "split"]

    def write_and_reload(df: DataFrame, categories: Sequence[str]) -> DataFrame:
        category_paths = [
            f"{root}/{files.partition_folder('category', name)}" for name in categories
        ]
        for path in filter(partial(files.exists, spark), category_paths):
            # Dynamic partition overwrite alone would leave stale rows in a split that is now empty.
            replace_table(df.drop("category").limit(0), path, ["split"])
        if categories:
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(*partition_cols).parquet(root)
        written_paths = list(filter(partial(files.exists, spark), category_paths))
        return read_partitioned(spark, root, df.schema, partition_cols, written_paths)

    return prepare_sets(spark, data_dir, run, output, write_and_reload).rows


def downsample_split_given_ratio(
    spark: SparkSession,
    data_dir: str,
    pn_ratio: float = 0.2,
    sampling: Sampling = Sampling(),
    table: str = "labeled_examples",
    output: str | None = None,
) -> DataFrame:
    """Downsample and split a prepared table using ``pn_ratio``, and write it to ``sets/split=``."""
    examples = locate_copies(read_table(spark, data_dir, table))
    splits_df = split_with_ratio(examples, pn_ratio, sampling)
    output = resolve_output_folder(spark, output, "given-ratio")
    splits_df.write.mode("overwrite").partitionBy("split").parquet(f"{output}/sets")
    return read_partitioned(spark, f"{output}/sets", splits_df.schema, ["split"])


def user_level_split(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = Lookback(),
    categories: Sequence[str] = CATEGORIES,
    sampling: Sampling = Sampling(),
    region: str = REGION,
) -> DataFrame:
    """Split the window by user so that no user appears in more than one split.

    The assignment is MD5-based, so other systems can reproduce it.
    """
    window_df = read_window(spark, data_dir, lookback, region)
    return split_by_user(window_df, categories, TEXT_FEATURES, sampling).drop(
        "fraction"
    )


def latest_example_per_user(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = Lookback(),
    categories: Sequence[str] = CATEGORIES,
    region: str = REGION,
) -> DataFrame:
    """Return each user's latest example in the window to avoid training on conflicting labels."""
    window_df = read_window(spark, data_dir, lookback, region)
    return get_latest_examples(window_df, categories, TEXT_FEATURES)
