"""A versioned Parquet table that supports crash-safe read-modify-write updates.

Overwriting a table while reading it loses rows if the job fails midway. Instead, each update is
written to a new ``version=<n>`` folder and becomes visible only once its commit marker exists.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from buyerlens.sources import files
from buyerlens.sources.tables import read_partitioned, replace_table

_VERSION_PREFIX = "version="
_COMMIT_MARKER = "_COMMITTED"


class VersionedTable:
    """A versioned table stored under ``root``. Not safe for concurrent writers.

    With a ``partition`` column, a version contains only the partitions it changed, and each
    partition is read from the latest version that contains it. The caller assigns version numbers,
    by day or by batch, which makes updates idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.partition = partition
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = [partition] if partition else []
        self._written_here: set[str] = set()

    def last_version(self, before: float = math.inf) -> int | None:
        return next(self._newest_first(before), None)

    def has(self, version: int) -> bool:
        """Return True if ``version`` or a later one has been committed."""
        latest_version = self.last_version()
        return latest_version is not None and latest_version >= version

    def partitions_of(self, version: int) -> list[str]:
        """List a version's partition folders, or ``[""]`` if the table is unpartitioned."""
        if not self.partition:
            return [""]
        return files.list_names(
            self.spark, self._folder(version), f"{self.partition}=*"
        )

    def read(
        self, before: float = math.inf, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state ``before`` the latest version.

        ``only`` restricts the read to the given partition folders.
        """
        folders = [
            f"{self._folder(version)}/{name}"
            for name, version in self._holders(before).items()
            if only is None or name in only
        ]
        return read_partitioned(
            self.spark, self.root, self.schema, self._partition_by, folders
        )

    def replace(self, df: DataFrame, version: int, rebalance: bool = True) -> None:
        """Commit ``df``, replacing the whole table or, if partitioned, the matching partitions."""
        if self.has(version):
            return
        conformed_df = df.to(self.schema.toNullable())
        replace_table(
            conformed_df, self._folder(version), self._partition_by, rebalance
        )
        files.write_text(self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}")
        self._written_here.add(self._folder(version))
        for folder in self._written_here.intersection(self.superseded_folders()):
            files.remove_folder(self.spark, folder)
            self._written_here.remove(folder)

    def upsert(self, updates_df: DataFrame, version: int, keys: Sequence[str]) -> None:
        """Commit ``updates_df``, replacing rows with matching ``keys`` and inserting the rest."""
        value_cols = [name for name in self.schema.names if name not in keys]
        latest = max_by(struct(*value_cols), "is_change").alias("newest")
        existing_df = self.read().withColumn("is_change", lit(False))
        combined_df = updates_df.withColumn("is_change", lit(True)).unionByName(
            existing_df
        )
        self.replace(
            combined_df.groupBy(*keys).agg(latest).select(*keys, "newest.*"), version
        )

    def superseded_folders(self) -> list[str]:
        """List the version folders that neither the current nor the previous state references.

        An update deletes only those written by this instance. The table's owner cleans up the rest.
        """
        latest_version = self.last_version()
        if latest_version is None:
            return []
        referenced = set(self._holders(before=latest_version).values())
        return [
            self._folder(v)
            for v in self._started()
            if v < latest_version and v not in referenced
        ]

    def _holders(self, before: float) -> dict[str, int]:
        """Map each partition folder to the latest committed version that contains it."""
        versions = sorted(
            islice(self._newest_first(before), None if self.partition else 1)
        )
        return {
            name: version
            for version in versions
            for name in self.partitions_of(version)
        }

    def _newest_first(self, before: float) -> Iterator[int]:
        for version in reversed(self._started()):
            if version < before and files.exists(
                self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}"
            ):
                yield version

    def _started(self) -> list[int]:
        names = files.list_names(self.spark, self.root, f"{_VERSION_PREFIX}*")
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)

    def _folder(self, version: int) -> str:
        return f"{self.root}/{_VERSION_PREFIX}{version}"
