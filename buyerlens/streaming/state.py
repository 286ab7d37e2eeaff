"""Keyed state for streams with unbounded lateness.

A watermark cannot bound this state on the executors, so it is stored in two tables. A daily load
updates most keys and is merged into the affected partitions of the large base table, ``settled``.
Small batches of late rows are buffered in the delta table, ``recent``, to avoid shuffling or
rewriting the base table.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from buyerlens.operators.layout import broadcast_if_small
from buyerlens.operators.unions import union_sources
from buyerlens.sources.files import partition_folder
from buyerlens.sources.versioned import VersionedTable

# Compact the delta once it reaches this fraction of the rows in the affected base partitions.
RECENT_SHARE = 0.1

# Each compaction task holds its rows in memory to merge them and sort them by partition.
ROWS_PER_TASK = 1_000_000


class StateChange(NamedTuple):
    """State rows for the same keys before and after a batch; all other keys are unchanged."""

    before: DataFrame
    after: DataFrame

    def applied_to(
        self,
        totals: DataFrame,
        keys: Sequence[str],
        count_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Incrementally update ``totals``, the result of ``count_fn`` on the full prior state."""
        count_cols = totals.drop(*keys).columns
        retractions = count_fn(self.before).withColumns(
            {name: -col(name) for name in count_cols}
        )
        combined_df = union_sources([totals, retractions, count_fn(self.after)])
        return combined_df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )


class KeyedState:
    """Running ``aggregates`` over ``stream``, keyed by all non-aggregated columns.

    Each aggregate must be associative, commutative and idempotent, like ``max``.
    """

    def __init__(
        self, stream: DataFrame, root: str, partition: str, **aggregates: Column
    ) -> None:
        self._keys = stream.drop(*aggregates).columns
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        spark, schema = stream.sparkSession, stream.schema
        self._settled = VersionedTable(spark, f"{root}/settled", schema, partition)
        self._recent = VersionedTable(spark, f"{root}/recent", schema)

    def read(self) -> DataFrame:
        return self._with_recent(self._settled.read())

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the state. Retrying the latest batch is idempotent."""
        delta_df = union_sources([batch_df, *self._recent_rows(before=batch_id)])
        n_delta_rows, partitions = self._measure(delta_df)
        base_df = self._settled.read(before=batch_id, only=partitions)
        n_base_rows = base_df.count()
        n_tasks = math.ceil((n_delta_rows + n_base_rows) / ROWS_PER_TASK)
        if n_delta_rows < RECENT_SHARE * n_base_rows:
            self._recent.replace(self._reduced(delta_df), batch_id)
        elif n_tasks <= 1:
            self._settled.replace(self._reduced(delta_df, base_df), batch_id)
        else:
            # Pre-aggregate the delta so that each key sends at most two rows to its task.
            combined_df = union_sources([self._reduced(delta_df), base_df])
            merged_df = self._reduced(combined_df.repartition(n_tasks, *self._keys))
            self._settled.replace(merged_df, batch_id, rebalance=False)

    def change_by(self, batch_df: DataFrame, batch_id: int) -> StateChange:
        """Return the state change caused by the most recently added batch."""
        if self._settled.has(batch_id):
            partitions = self._settled.partitions_of(batch_id)
            before = self._with_recent(
                self._settled.read(batch_id, partitions), batch_id
            )
            return StateChange(before, self._settled.read(only=partitions))

        _, partitions = self._measure(batch_df)
        state_df = union_sources(
            [self._settled.read(batch_id, partitions), *self._recent_rows(batch_id)]
        )
        # Wrap the join keys in a struct to make the comparison null-safe.
        join_key = struct(*self._keys)
        batch_keys = broadcast_if_small(
            batch_df.select(join_key.alias("arrived")).distinct()
        )
        before = self._reduced(
            state_df.join(batch_keys, join_key == col("arrived"), "left_semi")
        )
        return StateChange(before, self._reduced(before, batch_df))

    def _measure(self, df: DataFrame) -> tuple[int, list[str]]:
        """Return the row count of ``df`` and the partition folders its rows belong to."""
        partition = self._settled.partition
        counts = dict(df.groupBy(partition).count().collect())
        return sum(counts.values()), [
            partition_folder(partition, value) for value in counts
        ]

    def _recent_rows(self, before: float) -> list[DataFrame]:
        """Return the delta table in a list, or ``[]`` if it is missing or already compacted."""
        delta_version = self._recent.last_version(before)
        base_version = self._settled.last_version(before)
        return (
            [self._recent.read(before)]
            if delta_version is not None and delta_version > base_version
            else []
        )

    def _with_recent(self, base_df: DataFrame, before: float = math.inf) -> DataFrame:
        delta_dfs = self._recent_rows(before)
        return self._reduced(base_df, *delta_dfs) if delta_dfs else base_df

    def _reduced(self, *sources: DataFrame) -> DataFrame:
        return union_sources(sources).groupBy(*self._keys).agg(*self._aggregates)
