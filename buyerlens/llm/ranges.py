"""Range partitioning with boundaries that are sampled once and embedded in the query plan.

``repartitionByRange`` evaluates its entire input an extra time for sampling and does not expose its
boundaries. This module samples only keys and derives each row's range from its key alone. Ranges
can overlap so that each row's neighbours in the global sort order are available in its partition.
Keys must be bounded-size structs of non-null strings, numbers and booleans.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    dense_rank,
    desc,
    explode,
    from_json,
    get,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType

SAMPLES_PER_RANGE = 64
MAX_SAMPLES = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_for_range_bounds(df: DataFrame) -> DataFrame:
    """Sample enough rows to split ``df`` into balanced ranges, up to roughly ``MAX_SAMPLES``."""
    sample_size = min(
        SAMPLES_PER_RANGE * get_shuffle_partitions(df.sparkSession), MAX_SAMPLES
    )
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)


class KeyRanges:
    """Range partitioner on ``key`` using sample quantiles, with at most one range per shuffle partition."""

    def __init__(self, sample_df: DataFrame) -> None:
        keys = sorted(key for (key,) in sample_df.select("key").collect())
        n_partitions = min(get_shuffle_partitions(sample_df.sparkSession), len(keys))
        self._splitters = sorted(
            {keys[len(keys) * i // n_partitions] for i in range(1, n_partitions)}
        )
        self._bounds_type = ArrayType(sample_df.schema["key"].dataType)

    def partition(self, df: DataFrame) -> DataFrame:
        """Add a ``range`` column with each row's partition ID and repartition by it."""
        return self._by_range(df.withColumn("range", self._passed(self._splitters)))

    def partition_with_overlap(self, df: DataFrame, overlap: int) -> DataFrame:
        """Like ``partition``, but replicate the rows of ``overlap`` keys on either side into each range.

        The ``own`` column is false for replicated rows.
        """
        edge_keys = self._edge_keys(df, overlap + 1)
        split_indices = [
            bisect_left(edge_keys, splitter) for splitter in self._splitters
        ]
        lower_bounds = [edge_keys[max(i - overlap, 0)] for i in split_indices]
        upper_bounds = [
            edge_keys[i + overlap]
            for i in split_indices
            if i + overlap < len(edge_keys)
        ]
        range_ids = sequence(self._passed(upper_bounds), self._passed(lower_bounds))
        replicated_df = df.withColumn("range", explode(range_ids))
        is_primary = col("range") == self._passed(self._splitters)
        return self._by_range(replicated_df.withColumn("own", is_primary))

    def _by_range(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(len(self._splitters) + 1, col("range"))

    def _edge_keys(self, df: DataFrame, n_keys: int) -> list[Row]:
        """Return the ``n_keys`` smallest and largest distinct keys of each range, sorted."""
        keys_df = df.select("key", self._passed(self._splitters).alias("range"))

        def select_top_keys(order: Column) -> DataFrame:
            rank = dense_rank().over(Window.partitionBy("range").orderBy(order))
            return (
                keys_df.withColumn("place", rank)
                .where(col("place") <= n_keys)
                .select("key")
            )

        edge_keys_df = (
            select_top_keys(asc("key")).union(select_top_keys(desc("key"))).distinct()
        )
        return sorted(key for (key,) in edge_keys_df.collect())

    def _passed(self, bounds: Sequence[Row]) -> Column:
        """Count the sorted ``bounds`` less than or equal to the row's key using binary search."""
        if not bounds:
            return lit(0)
        bounds_col = from_json(
            lit(json.dumps([key.asDict() for key in bounds])), self._bounds_type
        )
        steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

        def advance(position: Column, step: Column) -> Column:
            can_advance = get(bounds_col, position + step - 1) <= col("key")
            return when(can_advance, position + step).otherwise(position)

        return aggregate(steps, lit(0), advance)
