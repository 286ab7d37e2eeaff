"""Lookback windows over daily snapshots, and distinct counts for many windows in one pass.

Exploding each row into every window that contains it would multiply the shuffle size by the window
length. Instead, windows are numbered and each row stores its window membership as a bitmask: window
``block * WINDOWS_PER_BLOCK + i`` is bit ``i`` of the ``windows`` column. Deduplication is then a
bitwise OR per example, which Spark partially aggregates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    getbit,
    greatest,
    inline,
    least,
    lit,
    sequence,
    when,
)

from buyerlens.functions.labels import weighted_class_counts
from buyerlens.functions.values import epoch_day
from buyerlens.operators.examples import (
    resolve_feature_names,
    fill_null_text_features,
    aggregate_per_class,
)
from buyerlens.settings import Lookback

WINDOWS_PER_BLOCK = 62


def in_lookback(lookback: Lookback) -> Column:
    """Return a predicate for the lookback days that allows partition and row group pruning."""
    day = col("grass_date")
    in_range = day.between(lookback.first_day, lookback.starting_day)
    return in_range if lookback.stride == 1 else in_range & day.isin(lookback.days)


def aggregate_sliding_windows(
    daily_summaries: DataFrame, by: Sequence[str], length: int, *aggregates: Column
) -> DataFrame:
    """Aggregate daily summaries over the sliding window ending on each day in the input."""
    day = col("grass_date")
    return (
        daily_summaries.withColumn(
            "starting_day", explode(sequence(day, date_add(day, length - 1)))
        )
        .groupBy(*by, "starting_day")
        .agg(F.max(day).alias("_newest"), *aggregates)
        .where(col("_newest") == col("starting_day"))
        .drop("_newest")
    )


def window_bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def count_days(condition: Column, lookback: Lookback) -> Column:
    """Return a bitmask aggregate counting the window's days with a row matching ``condition``."""
    day_offset = datediff(lit(lookback.starting_day), "grass_date")
    span_days = (lookback.starting_day - lookback.first_day).days + 1
    counts = []
    for block_start in range(0, span_days, WINDOWS_PER_BLOCK):
        in_block = day_offset.between(block_start, block_start + WINDOWS_PER_BLOCK - 1)
        day_bit = when(
            condition & in_block, window_bit(day_offset - block_start)
        ).otherwise(0)
        counts.append(bit_count(bit_or(day_bit)))
    return sum(counts)


def with_sliding_windows(snapshots: DataFrame, length: int) -> DataFrame:
    """Add ``block`` and the ``windows`` bitmask for all ``length``-day windows containing the row.

    Each sliding window is numbered by the epoch day of its end date.
    """
    first_window = epoch_day("grass_date")
    last_window = first_window + (length - 1)
    blocks = sequence(
        floor(first_window / WINDOWS_PER_BLOCK), floor(last_window / WINDOWS_PER_BLOCK)
    )
    block_start = col("block") * WINDOWS_PER_BLOCK
    start_bit = greatest(first_window - block_start, lit(0))
    stop_bit = least(last_window - block_start + 1, lit(WINDOWS_PER_BLOCK))
    with_blocks = snapshots.withColumn("block", explode(blocks))
    return with_blocks.withColumn(
        "windows", window_bit(stop_bit) - window_bit(start_bit)
    )


def window_end_date() -> Column:
    """Return the end date of the sliding window identified by ``window_no``."""
    return date_from_unix_date(col("window_no").cast("int"))


def compute_example_coverage(
    snapshots: DataFrame,
    categories: Sequence[str],
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each distinct example's window bitmask from rows with ``block`` and ``windows``."""
    coverage = aggregate_per_class(
        snapshots,
        categories,
        "windows",
        lambda in_class: bit_or(when(in_class, col("windows"))),
    )
    keys = [*by, "block", "user_id", *resolve_feature_names(features)]
    return (
        fill_null_text_features(snapshots, features)
        .groupBy(*keys)
        .agg(coverage.alias("coverage"))
        .select(*keys, inline("coverage"))
        .where(col("windows").isNotNull())
    )


def count_per_window(coverage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct ``positives`` and ``negatives`` per category and non-empty ``window_no``."""
    positions = explode(sequence(lit(0), lit(WINDOWS_PER_BLOCK - 1)))
    window_no = col("block") * WINDOWS_PER_BLOCK + col("position")
    return (
        coverage.groupBy(*by, "category", "label", "block", "windows")
        .count()
        .withColumn("position", positions)
        .where(getbit("windows", "position") == 1)
        .groupBy(*by, "category", window_no.alias("window_no"))
        .agg(*weighted_class_counts("count"))
    )
