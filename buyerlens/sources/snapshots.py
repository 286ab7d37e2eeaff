"""The daily profile snapshots, as folders ``grass_region=<region>/grass_date=<day>`` or a table.

A job's ``data_dir`` is either the root of such folders, or it holds ``profile_snapshots.parquet``,
which in turn is such a root or a plain table. The readers also take a table of the catalog. They
fail on a damaged day; jobs that must go on without it use ``sound_days``.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from buyerlens.settings import Lookback
from buyerlens.sources import day_folders, files
from buyerlens.sources.catalog import CatalogTable
from buyerlens.sources.day_folders import DayPartition, Layout
from buyerlens.sources.tables import (
    read_table,
    replace_partitions,
    require_columns,
    table_path,
)

PARTITION_COLUMNS = tuple(day_folders.PARTITION_TYPES)

_TABLE = "profile_snapshots"
_DATA_FILE_GLOB = "[!_.]*"

type Source = str | CatalogTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshot partitions under ``root``. Without a ``schema``, one is inferred per partition.

    Reads open only the requested partitions, so neither their cost nor their result depends on the
    rest of the store.
    """

    spark: SparkSession
    root: str
    schema: StructType | None = None

    @classmethod
    def create(cls, snapshots: DataFrame, root: str) -> "SnapshotStore":
        """Write ``snapshots`` under ``root``, overwriting their partitions, and return the store."""
        store = cls(snapshots.sparkSession, root, snapshots.schema)
        store.replace_days(snapshots)
        return store

    def folder(self, region: str, day: date) -> str:
        names = map(files.partition_folder, PARTITION_COLUMNS, (region, day))
        return "/".join([self.root, *names])

    def replace_days(self, snapshots: DataFrame) -> None:
        """Overwrite the partitions present in ``snapshots``, matching columns by name."""
        schema = self.schema or snapshots.schema
        require_columns(snapshots.columns, schema.names, "the delivery")
        replace_partitions(
            snapshots.to(schema.toNullable()), self.root, PARTITION_COLUMNS
        )

    def stored_days(self, region: str | None = None) -> list[tuple[str, date]]:
        """List the (region, day) partition keys, newest first, optionally for a single region."""
        regions = files.partition_values(self.spark, self.root, "grass_region")
        partition_keys = []
        for name in regions if region is None else [region]:
            folder = f"{self.root}/{files.partition_folder('grass_region', name)}"
            days = files.partition_values(self.spark, folder, "grass_date")
            partition_keys += [(name, date.fromisoformat(day)) for day in days]
        return sorted(partition_keys, key=lambda key: key[1], reverse=True)

    def open_folders(
        self, partition_keys: Iterable[tuple[str, date]]
    ) -> list[DayPartition]:
        """Return the requested partitions with their schemas, logging and skipping missing ones."""
        partitions = []
        for region, day in dict.fromkeys(partition_keys):
            if files.has_match(self.spark, self.folder(region, day), _DATA_FILE_GLOB):
                partitions.append(DayPartition(region, day, self.folder(region, day)))
            else:
                logger.warning(
                    "No snapshot for %s on %s; skipping the day", region, day
                )
        if self.schema is None:
            return day_folders.with_layouts(self.spark, partitions)
        return [
            replace(partition, layout=day_folders.schema_to_layout(self.schema))
            for partition in partitions
        ]

    def read(self, partitions: Sequence[DayPartition]) -> DataFrame:
        """Read ``partitions`` returned by ``open_folders``.

        If there are none, return an empty DataFrame with the newest readable schema.
        """
        for partition in partitions:
            if partition.error:
                raise OSError(f"cannot read {partition.path}: {partition.error}")
        if not partitions:
            return day_folders.scan_partitions(
                self.spark, self.root, self._newest_layout(), []
            )
        return day_folders.read_day_partitions(self.spark, self.root, partitions)

    def read_all(self) -> DataFrame:
        if self.schema is None:
            return self.read(self.open_folders(self.stored_days()))
        return day_folders.scan_partitions(
            self.spark, self.root, self._newest_layout(), None
        )

    def read_day(
        self, region: str, day: date, required: Sequence[str] = ()
    ) -> DataFrame:
        """Read one partition, raising if it is missing or its files lack ``required`` columns."""
        partitions = replace(self, schema=None).open_folders([(region, day)])
        if not partitions:
            raise FileNotFoundError(f"no snapshot in {self.folder(region, day)}")
        df = self.read(partitions)
        require_columns(df.columns, required, self.folder(region, day))
        return df

    def _newest_layout(self) -> Layout:
        if self.schema is not None:
            return day_folders.schema_to_layout(self.schema)
        for partition_key in self.stored_days():
            for partition in self.open_folders([partition_key]):
                if not partition.error:
                    return partition.layout
        raise FileNotFoundError(f"no readable snapshot folder under {self.root}")


def find_store(spark: SparkSession, source: Source) -> SnapshotStore | None:
    """Return the partitioned store for ``source``, or None if its snapshots are in a table."""
    roots = (
        [] if isinstance(source, CatalogTable) else [source, table_path(source, _TABLE)]
    )
    partitioned_roots = (
        root for root in roots if files.has_match(spark, root, "grass_region=*")
    )
    return next((SnapshotStore(spark, root) for root in partitioned_roots), None)


def read_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Read the snapshots for all regions and days."""
    store = find_store(spark, source)
    return store.read_all() if store else _read_full_table(spark, source)


def read_window(
    spark: SparkSession, source: Source, lookback: Lookback, region: str
) -> DataFrame:
    return read_days(spark, source, lookback.days, region)


def read_days(
    spark: SparkSession, source: Source, days: Sequence[date], region: str
) -> DataFrame:
    """Read a region's ``days`` without listing or scanning any other partitions."""
    if store := find_store(spark, source):
        return store.read(store.open_folders((region, day) for day in days))
    predicate = (col("grass_region") == region) & col("grass_date").isin(list(days))
    return _read_full_table(spark, source).where(predicate)


def read_period(
    spark: SparkSession,
    source: Source,
    start_date: date,
    end_date: date,
    region: str | None = None,
) -> DataFrame:
    """Read the available days in an inclusive date range, optionally for a single region."""
    if store := find_store(spark, source):
        partition_keys = [
            key for key in store.stored_days(region) if start_date <= key[1] <= end_date
        ]
        return store.read(store.open_folders(partition_keys))
    df = _read_full_table(spark, source).where(
        col("grass_date").between(str(start_date), str(end_date))
    )
    return df if region is None else df.where(col("grass_region") == region)


def _read_full_table(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, CatalogTable):
        return source.read(spark)
    return read_table(spark, source, _TABLE)
