"""Snapshot store maintenance: validation and handling of late-arriving data."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
)

from buyerlens.functions.labels import label_name, parse_label, parse_labels
from buyerlens.operators.copies import number_rare_duplicates
from buyerlens.operators.deliveries import (
    mark_as_original,
    delivery_rank,
    filter_latest_deliveries,
)
from buyerlens.operators.unions import union_sources
from buyerlens.settings import CATEGORIES, NUMERIC_FEATURES, TEXT_FEATURES
from buyerlens.sources import files
from buyerlens.sources.snapshots import PARTITION_COLUMNS, SnapshotStore, read_snapshots
from buyerlens.sources.tables import (
    distinct_values,
    read_partitioned,
    read_table,
    replace_table,
    require_columns,
    table_path,
)
from buyerlens.sources.workspace import leaves_no_scratch, resolve_output_folder


@leaves_no_scratch
def validate_snapshots(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CATEGORIES,
    output: str | None = None,
) -> DataFrame:
    """Split snapshot rows into clean and quarantine zones and return row counts by verdict.

    A single write populates ``checked/zone=clean`` and ``checked/zone=quarantine``, each partitioned
    by region and day. The clean zone can be used as the ``data_dir`` of a training job.
    """
    snapshots = read_snapshots(spark, data_dir)
    check_snapshot_columns(snapshots, categories)
    output = resolve_output_folder(spark, output, "validated")

    zone = when(col("verdict") == "clean", "clean").otherwise("quarantine")
    validated = with_verdicts(snapshots, categories).withColumn("zone", zone)
    replace_table(validated, f"{output}/checked", ["zone", *PARTITION_COLUMNS])
    written = read_partitioned(
        spark, f"{output}/checked", validated.schema, PARTITION_COLUMNS
    )
    return written.groupBy(*PARTITION_COLUMNS, "verdict").agg(
        count("*").alias("n_rows")
    )


def with_verdicts(snapshots: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Add a ``verdict`` column with each row's validation result.

    A row is ``no_user`` if ``user_id`` is null, otherwise ``bad_label`` unless every category's
    label is 0 or 1. Among the remaining rows, one copy of each is ``clean`` and its exact
    duplicates are ``repeat``.
    """
    has_valid_labels = reduce(
        and_,
        [label.isin(0, 1) for label in parse_labels(snapshots, categories).values()],
    )
    verdict = (
        when(isnull("user_id"), "no_user")
        .when(has_valid_labels & (col("copy_no") == 1), "clean")
        .when(has_valid_labels, "repeat")
        .otherwise("bad_label")
    )
    return (
        number_rare_duplicates(snapshots).withColumn("verdict", verdict).drop("copy_no")
    )


def check_snapshot_columns(snapshots: DataFrame, categories: Sequence[str]) -> None:
    """Raise if a key, label or feature column is missing or has a type that training cannot use."""
    allowed_types = {
        "user_id": (IntegralType, StringType),
        "grass_region": StringType,
        "grass_date": DateType,
        **dict.fromkeys(TEXT_FEATURES, StringType),
        **dict.fromkeys(NUMERIC_FEATURES, NumericType),
        **dict.fromkeys(
            map(label_name, categories), (NumericType, BooleanType, StringType)
        ),
    }
    require_columns(snapshots.columns, allowed_types, "the snapshot table")
    invalid_fields = [
        field.simpleString()
        for field in snapshots.schema
        if not isinstance(field.dataType, allowed_types.get(field.name, object))
    ]
    if invalid_fields:
        raise TypeError(
            f"snapshot columns have unusable types: {', '.join(invalid_fields)}"
        )


def replace_redelivered_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the store, apply late deliveries and return statistics for each stored partition."""
    originals = mark_as_original(read_snapshots(spark, data_dir))
    store = SnapshotStore.create(
        originals, resolve_output_folder(spark, output, "snapshots")
    )
    apply_deliveries(store, read_table(spark, data_dir, "late_snapshots"))

    snapshots = store.read_all()
    return snapshots.groupBy(*PARTITION_COLUMNS, "delivery_no").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        *[
            count_if(parse_label(snapshots, category) == 1).alias(f"positives{index}")
            for index, category in enumerate(CATEGORIES, start=1)
        ],
    )


def apply_deliveries(store: SnapshotStore, deliveries: DataFrame) -> None:
    """Overwrite each delivered day with its highest-numbered delivery, unless a higher one is stored.

    A delivery already in the store is rewritten, which repairs partitions left incomplete by an
    interrupted run. The operation is idempotent and independent of delivery order.
    """
    days = distinct_values(deliveries, "grass_date")
    existing = store.read_all().where(col("grass_date").isin(days))
    store.replace_days(filter_latest_deliveries(deliveries, rivals=existing))


def snapshot_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot completeness by arrival delay, to help choose a cutoff for late data.

    Returns one row per region and observed delay in days. Completeness is measured on each day's
    first delivery, even if it was late: ``share_arrived`` is the cumulative share of those rows
    loaded, ``days_absent`` counts days with no rows yet, and ``days_incomplete`` counts days with
    rows still to arrive. Subsequent deliveries are counted separately as redeliveries.
    """
    deliveries = [mark_as_original(read_snapshots(spark, data_dir))]
    if files.exists(spark, table_path(data_dir, "late_snapshots")):
        deliveries.append(read_table(spark, data_dir, "late_snapshots"))
    delay = datediff(col("loaded_at").cast("date"), "grass_date").alias("days_after")
    group_keys = [*PARTITION_COLUMNS, delivery_rank().alias("rank"), delay]
    arrivals = union_sources([df.groupBy(*group_keys).count() for df in deliveries])

    day_window = Window.partitionBy(*PARTITION_COLUMNS)
    is_first = col("is_first")
    first_delivery_delay = when(is_first, col("days_after"))
    counts_by_delay = (
        arrivals.withColumn("is_first", col("rank") == F.min("rank").over(day_window))
        .withColumn(
            "opens",
            first_delivery_delay == F.min(first_delivery_delay).over(day_window),
        )
        .withColumn(
            "completes",
            first_delivery_delay == F.max(first_delivery_delay).over(day_window),
        )
        .groupBy("grass_region", "days_after")
        .agg(
            F.sum(when(is_first, col("count")).otherwise(0)).alias("n_rows"),
            F.sum(when(is_first, 0).otherwise(col("count"))).alias("rows_redelivered"),
            count_distinct(when(~is_first, col("grass_date"))).alias(
                "days_redelivered"
            ),
            *[count_if(flag).alias(flag) for flag in ("opens", "completes")],
        )
    )
    region_window = Window.partitionBy("grass_region")
    cumulative_window = region_window.orderBy("days_after")

    def count_remaining(column: str) -> Column:
        return F.sum(column).over(region_window) - F.sum(column).over(cumulative_window)

    return counts_by_delay.select(
        "grass_region",
        "days_after",
        "n_rows",
        (
            F.sum("n_rows").over(cumulative_window)
            / F.sum("n_rows").over(region_window)
        ).alias("share_arrived"),
        count_remaining("opens").alias("days_absent"),
        count_remaining("completes").alias("days_incomplete"),
        "rows_redelivered",
        "days_redelivered",
    )
