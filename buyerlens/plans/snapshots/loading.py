"""Load snapshots from partition directories, catalog tables and multiple sources."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, pmod

from buyerlens.functions.labels import get_categories, label_name
from buyerlens.operators.examples import select_category_rows, unpivot_labels
from buyerlens.operators.unions import union_sources
from buyerlens.settings import (
    DATABASE,
    REGION,
    SNAPSHOT_TABLE,
    STARTING_DAY,
    TEXT_FEATURES,
    as_day,
)
from buyerlens.sources.catalog import CatalogTable
from buyerlens.sources.snapshots import (
    PARTITION_COLUMNS,
    SnapshotStore,
    find_store,
    read_snapshots,
)
from buyerlens.sources.tables import read_partitioned, read_table, replace_table
from buyerlens.sources.workspace import resolve_output_folder

UNION_COLUMNS = (
    "user_id",
    *PARTITION_COLUMNS,
    *TEXT_FEATURES,
    "tenure_months",
    "visits_30d",
    "label_category1",
    "label_category2",
)
USER_BUCKETS = 16


def load_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: date | str = STARTING_DAY,
    category: str = "category5",
    features: Sequence[str] = ("user_id", *TEXT_FEATURES),
    region: str = REGION,
    output: str | None = None,
) -> DataFrame:
    """Load one daily partition as a category's training rows, with types cast and nulls filled.

    An unpartitioned snapshot table is first written as a partitioned store under ``output``.
    """
    store = find_store(spark, data_dir)
    if store is None:
        root = resolve_output_folder(spark, output, "snapshots")
        store = SnapshotStore.create(read_snapshots(spark, data_dir), root)
    return load_day(store, region, as_day(day), category, features)


def load_day(
    store: SnapshotStore, region: str, day: date, category: str, features: Sequence[str]
) -> DataFrame:
    """Read a partition as (user_id, label, features); errors name a missing partition or column."""
    snapshot = store.read_day(
        region, day, required=["user_id", label_name(category), *features]
    )
    return select_category_rows(snapshot, category, features)


def labels_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``label_`` columns of any type to one integer label per snapshot row and category."""
    snapshots = read_snapshots(spark, data_dir)
    return unpivot_labels(
        snapshots, get_categories(snapshots), keep=["user_id", *PARTITION_COLUMNS]
    )


def catalog_snapshot_table(
    spark: SparkSession,
    data_dir: str,
    database: str = DATABASE,
    table: str = SNAPSHOT_TABLE,
    output: str | None = None,
) -> DataFrame:
    """Save the snapshots as a catalog table, read it back and return per-partition statistics.

    If ``output`` is omitted, the files are stored under the database location.
    """
    catalog_table = CatalogTable(database, table)
    catalog_table.save(read_snapshots(spark, data_dir), PARTITION_COLUMNS, output)
    return (
        catalog_table.read(spark)
        # An empty-string partition value is read back as null.
        .fillna({"grass_region": ""})
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def union_snapshot_sources(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("profile_snapshots", "late_snapshots"),
    columns: Sequence[str] = UNION_COLUMNS,
    buckets: int = USER_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Union snapshot tables by column name and write the result partitioned by user ID hash.

    Partitions are written to ``united/user_bucket=<n>``. Multiple tasks can write to the same
    partition, so the shared guest account, a hot key, does not end up in a single task.
    """
    sources = [read_table(spark, data_dir, name) for name in tables]
    unioned = union_sources(
        [first.select(*columns) for first in sources[:1]] + sources[1:]
    )
    bucketed = unioned.withColumn("user_bucket", pmod(F.hash("user_id"), lit(buckets)))
    output = resolve_output_folder(spark, output, "sources")
    replace_table(bucketed, f"{output}/united", ["user_bucket"])
    return read_partitioned(spark, f"{output}/united", unioned.schema, [])
