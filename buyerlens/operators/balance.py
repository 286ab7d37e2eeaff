"""Compute class counts for all categories in one pass over the snapshots."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    inline,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from buyerlens.functions.labels import (
    weighted_class_counts,
    parse_labels,
    find_missing_categories,
    with_all_labels,
)
from buyerlens.functions.ratios import pn_ratio
from buyerlens.functions.values import tagged_structs
from buyerlens.operators.examples import (
    resolve_feature_names,
    fill_null_text_features,
    aggregate_per_class,
)
from buyerlens.operators.windows import count_days
from buyerlens.settings import Lookback
from buyerlens.sources.sound_days import ReadFailure, ValidDays
from buyerlens.sources.tables import create_local_table

_COUNT_COLUMNS = ["n_rows", "positives", "negatives", "unusable"]
_DAILY_AUDIT_SCHEMA = (
    "grass_date date, category string, n_rows long, positives long, negatives long, unusable long, "
    "status string, error string, has_label boolean"
)


def count_classes(
    snapshots: DataFrame, categories: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count total, positive, negative and unusable rows per group and category."""
    counts = {
        category: {"positives": count_if(label == 1), "negatives": count_if(label == 0)}
        for category, label in parse_labels(snapshots, categories).items()
    }
    return (
        snapshots.groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            tagged_structs("category", counts).alias("counts"),
        )
        .select(*by, "n_rows", inline("counts"))
        .withColumn("unusable", col("n_rows") - col("positives") - col("negatives"))
        .select(*by, "category", *_COUNT_COLUMNS)
    )


def compute_positive_rates(
    snapshots: DataFrame, categories: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the positive rate per group and category over all rows, including unusable ones."""
    rate = zeroifnull(try_divide("positives", "n_rows"))
    counts = count_classes(snapshots, categories, by)
    return counts.select(
        *by, "category", "n_rows", "positives", rate.alias("positive_share")
    )


def account_for_days(
    window: ValidDays, days: Sequence[date], categories: Sequence[str]
) -> DataFrame:
    """Eagerly compute class counts, ``status`` and ``error`` for each day and category.

    The status comes from the day's read failure, if any. Otherwise it is ``loaded``, or ``empty``
    if the day has no rows. Table sources have no folders, so their days without rows are
    ``missing``. ``has_label`` is false if no day has a label column for the category.
    """
    spark = window.rows.sparkSession
    categories = list(dict.fromkeys(categories))
    unlabeled = find_missing_categories(window.rows, categories)
    counts_df = count_classes(
        with_all_labels(window.rows, categories), categories, ["grass_date"]
    )
    counts = {(row.grass_date, row.category): row[2:] for row in counts_df.collect()}
    rows = []
    for key in product(dict.fromkeys(days), categories):
        failure = window.faults.get(key)
        if failure is None and key not in counts:
            failure = ReadFailure(
                "empty" if window.from_folders else "missing", "the day has no rows"
            )
        day_counts = [0] * len(_COUNT_COLUMNS) if failure else counts[key]
        rows.append(
            (*key, *day_counts, *(failure or ("loaded", None)), key[1] not in unlabeled)
        )
    return create_local_table(spark, rows, _DAILY_AUDIT_SCHEMA)


def class_ratios(daily_audit: DataFrame) -> DataFrame:
    """Compute each audited day's positive-to-negative ratio, reporting failures in ``status``.

    The status is ``error`` for an unreadable day or a missing label, else ``no_data`` or ``ok``.
    """
    status = (
        when(
            ~col("has_label") | col("status").isin("unreadable", "bad_columns"), "error"
        )
        .when(col("n_rows") == 0, "no_data")
        .otherwise("ok")
    )
    return daily_audit.select(
        col("grass_date").alias("starting_day"),
        "category",
        "positives",
        "negatives",
        pn_ratio().alias("pn_ratio"),
        status.alias("status"),
    )


def audit_days(
    snapshots: DataFrame, lookbacks: Mapping[str, Lookback], categories: Sequence[str]
) -> DataFrame:
    """Count classes for each day of the named lookback windows and flag missing days."""
    calendar_rows = [
        (kind, category, step_no, day)
        for kind, lookback in lookbacks.items()
        for category in dict.fromkeys(categories)
        for step_no, day in enumerate(lookback.days)
    ]
    calendar = create_local_table(
        snapshots.sparkSession,
        calendar_rows,
        "window_kind string, category string, step_no int, grass_date date",
    )
    status = when(col("n_rows") == 0, "missing").otherwise("loaded")
    counts = count_classes(snapshots, categories, ["grass_date"])
    audit = calendar.join(counts, ["grass_date", "category"], "left").fillna(
        0, _COUNT_COLUMNS
    )
    return audit.select(*calendar.columns, *_COUNT_COLUMNS, status.alias("status"))


def count_classes_by_dedup_mode(
    window: DataFrame,
    lookback: Lookback,
    categories: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Count classes per category for each ``dedup`` mode: ``none``, ``per_day`` and ``window``.

    All three modes share one shuffle, which aggregates row and day counts per profile.
    """

    def count_occurrences(mask: Column) -> Column:
        return struct(
            count_if(mask).alias("none"), count_days(mask, lookback).alias("per_day")
        )

    dedup_modes = ["none", "per_day", "window"]
    weights = (
        fill_null_text_features(window, features)
        .groupBy("user_id", *resolve_feature_names(features))
        .agg(
            aggregate_per_class(window, categories, "seen", count_occurrences).alias(
                "classes"
            )
        )
        .select(inline("classes"))
        .groupBy("category", "label")
        .agg(
            F.sum("seen.none").alias("none"),
            F.sum("seen.per_day").alias("per_day"),
            count_if(col("seen.none") > 0).alias("window"),
        )
        .unpivot(["category", "label"], dedup_modes, "dedup", "weight")
    )
    zero_weights = create_local_table(
        window.sparkSession,
        [(category, 0, mode, 0) for category in categories for mode in dedup_modes],
        "category string, label int, dedup string, weight long",
    )
    padded_weights = weights.unionByName(zero_weights)
    return padded_weights.groupBy("category", "dedup").agg(
        *weighted_class_counts("weight")
    )


def compute_segment_rates(
    examples: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute positive rate and lift per category over a cube of ``segment_cols``.

    A null in a segment column marks the subtotal over all of its values.
    """
    sums = F.sum("n_examples").alias("n_examples"), F.sum("positives").alias(
        "positives"
    )
    rate = col("positives") / col("n_examples")
    cube = (
        examples.groupBy("category", *segment_cols)
        .agg(count("*").alias("n_examples"), F.sum("label").alias("positives"))
        .cube("category", *segment_cols)
        .agg(*sums)
        .where(col("category").isNotNull())
        .withColumn("positive_rate", rate)
    )
    # The grand total is the row with the most examples. There is only one per requested category,
    # so the totals are safe to broadcast.
    overall = cube.groupBy("category").agg(
        max_by("positive_rate", "n_examples").alias("overall")
    )
    with_overall = cube.join(broadcast(overall), "category")
    return with_overall.withColumn("lift", try_divide("positive_rate", "overall")).drop(
        "overall"
    )
