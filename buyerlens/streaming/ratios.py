"""Incrementally update daily and sliding-window class ratios from a snapshot stream."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, count_if, datediff, inline
from pyspark.sql.streaming import DataStreamWriter

from buyerlens.functions.labels import parse_labels
from buyerlens.functions.ratios import pn_ratio, sampling_fraction
from buyerlens.functions.values import tagged_structs
from buyerlens.operators.examples import labeled_examples
from buyerlens.operators.windows import (
    count_per_window,
    window_end_date,
    with_sliding_windows,
)
from buyerlens.settings import (
    CATEGORIES,
    ALLOWED_LATENESS_DAYS,
    REGION,
    TEXT_FEATURES,
    Lookback,
    Sampling,
)
from buyerlens.sources.snapshots import PARTITION_COLUMNS, read_snapshots
from buyerlens.sources.versioned import VersionedTable
from buyerlens.sources.workspace import resolve_output_folder
from buyerlens.streaming.landing import create_batch_writer
from buyerlens.streaming.replay import replay, snapshot_feed
from buyerlens.streaming.state import KeyedState


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding-window settings: example selection, length in days, and target ``np_ratio``."""

    categories: Sequence[str] = CATEGORIES
    features: Sequence[str] = TEXT_FEATURES
    region: str = REGION
    length: int = Lookback.length
    np_ratio: float = Sampling.np_ratio


def stream_daily_class_ratio(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CATEGORIES,
    days_open: int = ALLOWED_LATENESS_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Replay the snapshots as a stream and return the daily class ratios."""
    output = resolve_output_folder(spark, output, "daily-ratios")
    feed = snapshot_feed(read_snapshots(spark, data_dir), categories, [])
    replay(
        partial(daily_ratio_writer, categories=categories, days_open=days_open),
        output,
        feed,
    )
    return daily_ratio_table(spark, output).read()


def daily_ratio_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = (
        "grass_region string, grass_date date, category string, positives long, negatives long, "
        "late_rows long, pn_ratio double"
    )
    return VersionedTable(spark, f"{output}/daily_ratios", schema)


def daily_ratio_writer(
    snapshots: DataFrame,
    output: str,
    categories: Sequence[str] = CATEGORIES,
    days_open: int = ALLOWED_LATENESS_DAYS,
) -> DataStreamWriter:
    """Upsert class ratios by region and day; late rows count only toward ``late_rows``.

    Lateness comes from each row's load date rather than a watermark, so results are independent of
    batch boundaries. The streaming state is one row of counters per region and day.
    """
    is_late = datediff(col("loaded_at").cast("date"), "grass_date") > days_open
    counts = {
        category: {
            "positives": count_if(~is_late & (label == 1)),
            "negatives": count_if(~is_late & (label == 0)),
            "late_rows": count_if(is_late),
        }
        for category, label in parse_labels(snapshots, categories).items()
    }
    ratios = (
        snapshots.groupBy(*PARTITION_COLUMNS)
        .agg(tagged_structs("category", counts).alias("counts"))
        .select(*PARTITION_COLUMNS, inline("counts"))
        .withColumn("pn_ratio", pn_ratio())
    )
    table = daily_ratio_table(snapshots.sparkSession, output)

    def upsert_ratios(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # This retried batch is already written, but must be consumed to commit its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch_id, keys=[*PARTITION_COLUMNS, "category"])

    return create_batch_writer(ratios, upsert_ratios, output, mode="update")


def stream_rolling_window_ratio(
    spark: SparkSession,
    data_dir: str,
    windows: SlidingWindows = SlidingWindows(),
    output: str | None = None,
) -> DataFrame:
    """Replay the snapshots as a stream and return the class counts for each sliding window."""
    output = resolve_output_folder(spark, output, "window-ratios")
    columns = ["user_id", *windows.features]
    feed = snapshot_feed(read_snapshots(spark, data_dir), windows.categories, columns)
    replay(partial(window_ratio_writer, windows=windows), output, feed)
    return window_ratio_table(spark, output).read()


def window_ratio_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = "category string, window_end date, positives long, negatives long, fraction double"
    return VersionedTable(spark, f"{output}/window_ratios", schema)


def window_ratio_writer(
    snapshots: DataFrame, output: str, windows: SlidingWindows = SlidingWindows()
) -> DataStreamWriter:
    """Update the deduplicated class counts and sampling fraction of each window a batch affects.

    The state is one bitmask per example and block of 62 windows, so duplicates have no effect,
    even across batches. Blocks that receive no new rows are never read again.
    """
    region_df = snapshots.where(col("grass_region") == windows.region)
    windowed_df = with_sliding_windows(region_df, windows.length)
    window_cols = ["block", "windows"]
    examples = labeled_examples(
        windowed_df, windows.categories, windows.features, window_cols
    )
    state = KeyedState(
        examples, f"{output}/seen_examples", "block", windows=bit_or("windows")
    )
    table = window_ratio_table(snapshots.sparkSession, output)
    fraction = sampling_fraction(pn_ratio(), windows.np_ratio)

    def count_classes(coverage_df: DataFrame) -> DataFrame:
        return count_per_window(coverage_df).withColumn("window_end", window_end_date())

    def update_ratios(batch_df: DataFrame, batch_id: int) -> None:
        state.add(batch_df, batch_id)
        change = state.change_by(batch_df, batch_id)
        previous_counts = table.read().drop("fraction")
        counts = change.applied_to(
            previous_counts, ["category", "window_end"], count_classes
        )
        table.replace(counts.withColumn("fraction", fraction), batch_id)

    return create_batch_writer(examples, update_ratios, output)
