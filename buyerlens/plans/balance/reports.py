"""Class balance reports by day, window and segment."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerlens.functions.ratios import is_capped, pn_ratio, sampling_fraction
from buyerlens.operators import balance
from buyerlens.operators.examples import get_distinct_examples
from buyerlens.settings import (
    CATEGORIES,
    CONFIGURED_CATEGORIES,
    DATABASE,
    REGION,
    STARTING_DAY,
    STRIDED_LOOKBACK,
    TEXT_FEATURES,
    Lookback,
    Sampling,
    as_day,
)
from buyerlens.sources.catalog import resolve_snapshot_source
from buyerlens.sources.snapshots import (
    PARTITION_COLUMNS,
    read_days,
    read_snapshots,
    read_window,
)
from buyerlens.sources.sound_days import ReadRequest, with_sound_days
from buyerlens.sources.workspace import leaves_no_scratch


@leaves_no_scratch
def class_ratio_report(
    spark: SparkSession,
    data_dir: str,
    starting_days: Sequence[date | str] = (STARTING_DAY, date(2020, 10, 25)),
    categories: Sequence[str] = (*CONFIGURED_CATEGORIES, "category9"),
    region: str = REGION,
    database: str = DATABASE,
    table: str | None = None,
) -> DataFrame:
    """Report the positive-to-negative ratio per category and starting day.

    A missing or unreadable day, or a category without a label column, gets a status instead of
    failing the report. If ``table`` is given, snapshots are read from the catalog.
    """
    days = [as_day(day) for day in starting_days]
    request = ReadRequest(region, days, categories, optional=["user_id"])
    count_classes = partial(balance.account_for_days, days=days, categories=categories)
    source = resolve_snapshot_source(data_dir, database, table)
    return balance.class_ratios(with_sound_days(spark, source, request, count_classes))


def positive_share_report(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CONFIGURED_CATEGORIES,
) -> DataFrame:
    """Report each category's positive rate over all rows, per region and day."""
    snapshots = read_snapshots(spark, data_dir)
    return balance.compute_positive_rates(snapshots, categories, by=PARTITION_COLUMNS)


def window_day_audit(
    spark: SparkSession,
    data_dir: str,
    starting_day: date | str = STARTING_DAY,
    categories: Sequence[str] = CATEGORIES,
    region: str = REGION,
) -> DataFrame:
    """Report class counts for each day in the daily and strided windows, including missing days."""
    lookbacks = {
        "daily": Lookback(starting_day),
        "strided": Lookback(starting_day, stride=STRIDED_LOOKBACK.stride),
    }
    days = sorted({day for lookback in lookbacks.values() for day in lookback.days})
    return balance.audit_days(
        read_days(spark, data_dir, days, region), lookbacks, categories
    )


def window_class_ratio(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = Lookback(),
    categories: Sequence[str] = CONFIGURED_CATEGORIES,
    np_ratio: float = Sampling.np_ratio,
    region: str = REGION,
) -> DataFrame:
    """Report how deduplicating the window changes each class ratio and the sampling fraction.

    A user who buys on one day out of ten counts once in each class after deduplication, so the
    ratio rises sharply and the fraction can reach its cap.
    """
    snapshots = read_window(spark, data_dir, lookback, region)
    return balance.count_classes_by_dedup_mode(
        snapshots, lookback, categories, TEXT_FEATURES
    ).withColumns(
        {
            "pn_ratio": pn_ratio(),
            "fraction": sampling_fraction(pn_ratio(), np_ratio),
            "capped": is_capped(np_ratio),
        }
    )


def segment_positive_rates(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = Lookback(),
    categories: Sequence[str] = CATEGORIES,
    region: str = REGION,
) -> DataFrame:
    """Report the window's positive rate by age range and gender, as a baseline for models."""
    snapshots = read_window(spark, data_dir, lookback, region)
    examples = get_distinct_examples(snapshots, categories, TEXT_FEATURES)
    return balance.compute_segment_rates(examples, TEXT_FEATURES)
