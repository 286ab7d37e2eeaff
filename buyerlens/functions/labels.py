"""Parsing and class counts for the ``label_<category>`` columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import BooleanType, NumericType, StringType

from buyerlens.functions.values import quoted

LABEL_PREFIX = "label_"

# An optional sign followed by ASCII digits, allowing leading and trailing ASCII whitespace.
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def label_name(category: str) -> str:
    return LABEL_PREFIX + category


def get_categories(snapshots: DataFrame) -> list[str]:
    """Return the categories that have a label column, in column order."""
    label_cols = [name for name in snapshots.columns if name.startswith(LABEL_PREFIX)]
    return [name.removeprefix(LABEL_PREFIX) for name in label_cols]


def find_missing_categories(
    snapshots: DataFrame, categories: Iterable[str]
) -> list[str]:
    """Return the ``categories`` that have no label column."""
    return [
        category
        for category in categories
        if label_name(category) not in snapshots.columns
    ]


def with_all_labels(snapshots: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Add a null label column for each category that is missing one."""
    missing_cols = map(label_name, find_missing_categories(snapshots, categories))
    return snapshots.withColumns(dict.fromkeys(missing_cols, lit(None).cast("int")))


def parse_label(snapshots: DataFrame, category: str) -> Column:
    """Cast a category's label to a 32-bit integer, or null if it cannot be parsed.

    Booleans become 1 or 0, fractions are truncated toward zero, and strings must be integers.
    """
    name = label_name(category)
    if name not in snapshots.columns:
        raise ValueError(f"the snapshots have no column {name}")
    value = col(quoted(name))
    data_type = snapshots.schema[name].dataType
    if isinstance(data_type, StringType):
        return when(
            value.isin("0", "1") | value.rlike(_INTEGER_PATTERN), value.try_cast("int")
        )
    if isinstance(data_type, (NumericType, BooleanType)):
        return value.try_cast("int")
    return lit(None).cast("int")


def parse_labels(snapshots: DataFrame, categories: Iterable[str]) -> dict[str, Column]:
    """Map each distinct category to its parsed label column, preserving input order."""
    labels = {category: parse_label(snapshots, category) for category in categories}
    if not labels:
        raise ValueError("at least one category is needed")
    return labels


def is_valid_label(label_col: str = "label") -> Column:
    """Check whether the label is valid for training (0 or 1)."""
    return col(label_col).isin(0, 1)


def class_counts(label_col: str = "label") -> tuple[Column, Column]:
    """Return ``positives`` and ``negatives`` aggregates, ignoring labels other than 0 and 1."""
    label = col(label_col)
    return count_if(label == 1).alias("positives"), count_if(label == 0).alias(
        "negatives"
    )


def weighted_class_counts(weight_col: str) -> tuple[Column, Column]:
    """Like ``class_counts``, but weighted by ``weight_col``. Labels must be 0 or 1."""
    label, weight = col("label"), col(weight_col)
    return F.sum(label * weight).alias("positives"), F.sum((1 - label) * weight).alias(
        "negatives"
    )


def has_both_classes() -> Column:
    return (col("positives") > 0) & (col("negatives") > 0)
