"""Select the latest delivery when a region and day is delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from buyerlens.operators.layout import broadcast_if_small


def mark_as_original(snapshots_df: DataFrame) -> DataFrame:
    """Mark rows as the original delivery by setting ``delivery_no`` to null."""
    return snapshots_df.withColumn("delivery_no", lit(None).cast("int"))


def delivery_rank() -> Column:
    """Return the sort key for deliveries. The original (null ``delivery_no``) sorts first."""
    return coalesce(col("delivery_no").cast("long"), lit(-(1 << 62)))


def filter_latest_deliveries(
    df: DataFrame, rivals: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest delivery per ``by`` group, region and day, unless ``rivals`` supersedes it."""
    group_keys = [*by, "grass_region", "grass_date"]
    join_keys = [*group_keys, "delivery_rank"]
    ranked_df = df.withColumn("delivery_rank", delivery_rank())
    deliveries_df = ranked_df.select(*join_keys)
    if rivals is not None:
        deliveries_df = deliveries_df.union(rivals.select(*group_keys, delivery_rank()))
    latest_df = deliveries_df.groupBy(*group_keys).agg(
        F.max("delivery_rank").alias("delivery_rank")
    )
    return ranked_df.join(broadcast_if_small(latest_df), join_keys, "left_semi").drop(
        "delivery_rank"
    )
