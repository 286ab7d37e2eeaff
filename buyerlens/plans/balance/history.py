"""Historical training window sizes, computed exactly or estimated from stored sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    inline,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from buyerlens.functions.labels import parse_labels
from buyerlens.functions.ratios import pn_ratio
from buyerlens.functions.values import quoted, tagged_structs
from buyerlens.operators import windows
from buyerlens.settings import CATEGORIES, TEXT_FEATURES, Lookback, as_day
from buyerlens.sources.snapshots import PARTITION_COLUMNS, read_snapshots
from buyerlens.sources.tables import overwrite_and_reload
from buyerlens.sources.workspace import resolve_output_folder

# A sketch keeps the 2**14 smallest user hashes: 128 KiB, with a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def window_ratio_backfill(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CATEGORIES,
    length: int = Lookback.length,
) -> DataFrame:
    """Compute deduplicated class counts for every historical window, per region and starting day.

    All windows are counted from one shuffle of the distinct profiles, regardless of window length.
    """
    snapshots = read_snapshots(spark, data_dir)
    by = ["grass_region"]
    windowed_snapshots = windows.with_sliding_windows(snapshots, length)
    coverage = windows.compute_example_coverage(
        windowed_snapshots, categories, TEXT_FEATURES, by
    )
    counts = windows.count_per_window(coverage, by)
    counts = counts.withColumn("starting_day", windows.window_end_date()).drop(
        "window_no"
    )

    days = snapshots.select(*PARTITION_COLUMNS).distinct()
    days_loaded = count("*").cast("int").alias("days_loaded")
    return (
        windows.aggregate_sliding_windows(days, by, length, days_loaded)
        .withColumn("category", explode(array_distinct(lit(list(categories)))))
        .join(counts, [*by, "starting_day", "category"], "left")
        .fillna(0, ["positives", "negatives"])
        .withColumn("pn_ratio", pn_ratio())
    )


def approx_window_reach(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CATEGORIES,
    length: int = Lookback.length,
    since: date | str = date.min,
    output: str | None = None,
) -> DataFrame:
    """Write daily sketch summaries and use them to estimate distinct users and buyers per window.

    Days before ``since`` are not reprocessed; ``output`` retains their summaries from earlier runs.
    """
    snapshots = read_snapshots(spark, data_dir).where(
        col("grass_date") >= str(as_day(since))
    )
    summaries = summarize_days(snapshots, categories)
    stored_summaries = overwrite_and_reload(
        summaries, resolve_output_folder(spark, output, "day-summaries"), ["grass_date"]
    )
    return reach_from_summaries(stored_summaries, categories, length)


def summarize_days(snapshots: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute row counts and theta sketches of users and per-category buyers, by region and day.

    A theta sketch depends only on the set of users, so row order and duplicates have no effect.
    """
    user_id = col("user_id")
    sketch_inputs = {"users": user_id} | {
        f"buyers_{category}": when(label == 1, user_id)
        for category, label in parse_labels(snapshots, categories).items()
    }
    return snapshots.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("n_rows"),
        *[
            theta_sketch_agg(ids, SKETCH_SIZE_LOG2).alias(name)
            for name, ids in sketch_inputs.items()
        ],
    )


def reach_from_summaries(
    summaries: DataFrame, categories: Sequence[str], length: int
) -> DataFrame:
    buyer_counts = {
        category: {"n_buyers": _estimate_reach(f"buyers_{category}")}
        for category in categories
    }
    reach = windows.aggregate_sliding_windows(
        summaries,
        ["grass_region"],
        length,
        F.sum("n_rows").alias("n_rows"),
        _estimate_reach("users").alias("n_users"),
        tagged_structs("category", buyer_counts).alias("buyers"),
    )
    return reach.select("*", inline("buyers")).select(
        "grass_region", "starting_day", "category", "n_rows", "n_users", "n_buyers"
    )


def _estimate_reach(sketch_column: str) -> Column:
    return theta_sketch_estimate(
        theta_union_agg(quoted(sketch_column), SKETCH_SIZE_LOG2)
    )
