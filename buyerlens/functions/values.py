"""Cleaning rules for feature values and probabilities."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nanvl,
    struct,
    unix_date,
    when,
)

from buyerlens.settings import UNKNOWN


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def fill_missing_text(name: str) -> Column:
    """Replace nulls in a string column with ``unknown``."""
    return coalesce(col(name), lit(UNKNOWN))


def fill_missing_number(name: str) -> Column:
    """Cast to double and replace null and NaN with 0, matching the input to the tree models."""
    return coalesce(nanvl(col(name).cast("double"), lit(0.0)), lit(0.0))


def finite_or_null(name: str) -> Column:
    """Cast to double and replace NaN and infinite values with null."""
    value = col(name).cast("double")
    return when(F.abs(value) < float("inf"), value)


def is_probability(name: str = "probability") -> Column:
    """Check whether the value is in [0, 1]. NaN fails, as Spark orders it above every number."""
    return col(name).between(0.0, 1.0)


def epoch_day(day: Column | str) -> Column:
    """Return days since the Unix epoch as a long, so that window arithmetic cannot overflow."""
    return unix_date(day).cast("long")


def tagged_structs(tag: str, fields: Mapping[object, Mapping[str, Column]]) -> Column:
    """Build an array with one struct per entry in ``fields``, storing its key in the ``tag`` field.

    Pass the result to ``inline`` to unpivot from wide to long format. Building it inside an
    aggregation shuffles the data in wide format, so rows are only exploded after aggregating.
    """
    return array(
        *[
            struct(
                lit(key).alias(tag),
                *[value.alias(name) for name, value in values.items()]
            )
            for key, values in fields.items()
        ]
    )
