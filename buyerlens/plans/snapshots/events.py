"""Build labeled daily snapshots from a raw event log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnan

from buyerlens.settings import UNKNOWN
from buyerlens.sources.tables import overwrite_and_reload, read_table
from buyerlens.sources.workspace import resolve_output_folder

HIGH_VALUE_THRESHOLD = 150


def snapshots_from_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one labeled profile per user and active day, partitioned by day.

    Events are aggregated to one row per user and day before the join, which limits skew from
    highly active users.
    """
    customers, nations, regions, events = (
        read_table(spark, data_dir, name)
        for name in ("customer", "nation", "region", "events")
    )
    profiles = (
        customers.join(nations, col("c_nationkey") == col("n_nationkey"), "left")
        .join(regions, col("n_regionkey") == col("r_regionkey"), "left")
        .selectExpr(
            "c_custkey AS user_id", "c_mktsegment AS segment", "r_name AS home_region"
        )
    )
    snapshots = aggregate_daily_activity(events).join(profiles, "user_id", "left")
    filled = snapshots.fillna(UNKNOWN, ["segment", "home_region"])
    return overwrite_and_reload(
        filled, resolve_output_folder(spark, output, "event-snapshots"), ["ds"]
    )


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Compute the event count and binary labels per user and calendar day ``ds``."""
    event_type = col("event_type")
    value = col("value")
    return (
        events.where(col("user_id").isNotNull() & col("ts").isNotNull())
        .groupBy("user_id", col("ts").cast("date").alias("ds"))
        .agg(
            count("*").alias("n_events"),
            _any_event_flag(event_type == "purchase").alias("label_purchase"),
            _any_event_flag(event_type == "signup").alias("label_signup"),
            _any_event_flag((value > HIGH_VALUE_THRESHOLD) & ~isnan(value)).alias(
                "label_highvalue"
            ),
        )
    )


def _any_event_flag(condition: Column) -> Column:
    return (count_if(condition) > 0).cast("int")
