"""Jobs that handle corrupt snapshot partitions and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerlens.functions.labels import (
    get_categories,
    class_counts,
    label_name,
    parse_label,
    with_all_labels,
)
from buyerlens.functions.values import quoted
from buyerlens.operators.balance import account_for_days
from buyerlens.operators.examples import (
    get_examples_with_last_seen,
    resolve_feature_names,
)
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.settings import CATEGORIES, REGION, TEXT_FEATURES, Lookback
from buyerlens.sources.day_folders import DayPartition, schema_to_layout
from buyerlens.sources.snapshots import (
    PARTITION_COLUMNS,
    SnapshotStore,
    find_store,
    read_snapshots,
)
from buyerlens.sources.sound_days import ReadRequest, ValidDays, with_sound_days
from buyerlens.sources.tables import (
    materialize_locally,
    read_partitioned,
    replace_table,
    create_local_table,
)
from buyerlens.sources.workspace import leaves_no_scratch, resolve_output_folder

_PARTITION_SCHEMA = "grass_region string, grass_date date"


@leaves_no_scratch
def recover_damaged_window(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = Lookback(),
    categories: Sequence[str] = CATEGORIES,
    features: Sequence[str] = TEXT_FEATURES,
    region: str = REGION,
    output: str | None = None,
) -> DataFrame:
    """Build each category's examples from the window's valid days and report each day's status.

    A day that is missing, unreadable, empty or lacks a column is skipped entirely and recorded with
    its error in ``skipped_days``. Deduplicated examples are written to ``examples``, and each is
    counted under the latest day it appears on.
    """
    output, join_keys = resolve_output_folder(spark, output, "recovered-window"), [
        "category",
        "grass_date",
    ]
    paths = {
        name: f"{output}/{name}/starting_day={lookback.starting_day}"
        for name in ("examples", "skipped_days")
    }

    def write_examples_and_report(window: ValidDays) -> DataFrame:
        day_statuses = account_for_days(window, lookback.days, categories)
        examples = get_examples_with_last_seen(
            with_all_labels(window.rows, categories), categories, features
        )
        replace_table(examples, paths["examples"], ["category"])
        skipped = day_statuses.where(col("status") != "loaded").select(
            *join_keys, "status", "error"
        )
        replace_table(skipped, paths["skipped_days"])

        written = read_partitioned(
            spark, paths["examples"], examples.schema, ["category"]
        )
        by_last_seen = written.groupBy("category", col("last_seen").alias("grass_date"))
        report = day_statuses.select(*join_keys, "status", "n_rows")
        return materialize_locally(
            report.join(by_last_seen.agg(*class_counts()), join_keys, "left").fillna(0)
        )

    request = ReadRequest(
        region, lookback.days, categories, ["user_id", *resolve_feature_names(features)]
    )
    return with_sound_days(spark, data_dir, request, write_examples_and_report)


@leaves_no_scratch
def unify_snapshot_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite daily partitions with added, dropped or retyped columns under a single schema.

    Labels are cast to integers. Columns missing from a row's partition are null and listed in
    ``absent_columns``. The table is written to ``snapshots``, and ``column_history`` records each
    day's columns and their types. The job fails if any day's row count changes.
    """
    output = resolve_output_folder(spark, output, "unified-history")
    partition_keys = list(PARTITION_COLUMNS)
    snapshots, partitions = _read_snapshots_with_partitions(spark, data_dir)
    history = [
        (partition.region, partition.day, name, data_type.simpleString())
        for partition in partitions
        for name, data_type in partition.layout.items()
    ]
    history = create_local_table(
        spark, history, f"{_PARTITION_SCHEMA}, column_name string, stored_type string"
    )
    replace_table(history, f"{output}/column_history")

    columns = schema_to_layout(snapshots.schema).keys()
    absent_columns = [
        (p.region, p.day, ",".join(sorted(columns - p.layout.keys())))
        for p in partitions
    ]
    absent_columns = broadcast_if_small(
        create_local_table(
            spark, absent_columns, f"{_PARTITION_SCHEMA}, absent_columns string"
        )
    )
    labels = {
        label_name(name): parse_label(snapshots, name)
        for name in get_categories(snapshots)
    }
    unified = snapshots.withColumns(labels).join(absent_columns, partition_keys)
    unified = unified.select(*map(quoted, snapshots.columns), "absent_columns")
    written = SnapshotStore.create(unified, f"{output}/snapshots").read_all()

    mismatch = (
        snapshots.groupBy(*partition_keys)
        .count()
        .exceptAll(written.groupBy(*partition_keys).count())
        .first()
    )
    if mismatch:
        raise RuntimeError(
            f"the rows of {mismatch.grass_region} on {mismatch.grass_date} did not survive"
        )
    return written


def _read_snapshots_with_partitions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[DayPartition]]:
    """Return all snapshots and each day's schema. Days in an unpartitioned table share its schema."""
    if store := find_store(spark, data_dir):
        partitions = store.open_folders(store.stored_days())
        return store.read(partitions), partitions
    snapshots = read_snapshots(spark, data_dir)
    partition_values = snapshots.select(*PARTITION_COLUMNS).distinct().collect()
    return snapshots, [
        DayPartition(*row, data_dir, schema_to_layout(snapshots.schema))
        for row in partition_values
    ]
