"""Persistent ledger of training tasks that survives job restarts."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from buyerlens.sources import files
from buyerlens.sources.tables import (
    read_partitioned,
    replace_partitions,
    create_local_table,
)

_LEDGER_SCHEMA = (
    "attempt int, starting_day date, category string, status string, error string, "
    "duration_s double, n_examples long, test_roc_auc double"
)
_PARTITION_BY = ["attempt", "starting_day", "category"]


class TaskRecord(NamedTuple):
    starting_day: date
    category: str
    status: str
    error: str | None
    duration_s: float
    n_examples: int = 0
    test_roc_auc: float | None = None


class Ledger:
    """Task ledger stored under ``root``. Each job run opens it with the next ``attempt`` number.

    Each record is written to its own partition, so tasks can write concurrently and each write is
    atomic.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.attempt = 1 + max(
            (int(name.split("=")[1]) for name in self._attempts()), default=0
        )

    def record(self, task: TaskRecord) -> None:
        record_df = create_local_table(
            self.spark, [(self.attempt, *task)], _LEDGER_SCHEMA
        )
        replace_partitions(record_df, self.root, _PARTITION_BY)

    def history(self) -> DataFrame:
        """Return all records from all attempts."""
        folders = [f"{self.root}/{name}" for name in self._attempts()]
        schema = StructType.fromDDL(_LEDGER_SCHEMA)
        return read_partitioned(self.spark, self.root, schema, _PARTITION_BY, folders)

    def tasks(self) -> DataFrame:
        """Return the latest record for each task, with the ``attempt`` that first recorded it."""
        key_cols = TaskRecord._fields[:2]
        value_cols = TaskRecord._fields[2:]
        latest = max_by(struct(*value_cols), "attempt").alias("latest")
        tasks = (
            self.history()
            .groupBy(*key_cols)
            .agg(F.min("attempt").alias("attempt"), latest)
        )
        return tasks.select(*key_cols, "attempt", "latest.*")

    def _attempts(self) -> list[str]:
        return files.list_names(self.spark, self.root, "attempt=*")
