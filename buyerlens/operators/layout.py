"""Choose join strategies and partitioning based on measured sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from buyerlens.sources.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 << 20


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether ``df``, including long strings and arrays, fits the broadcast size limit."""
    row_bytes = octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint the small side of a join and broadcast it if it fits in ``max_bytes``.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    df = checkpoint(df)
    return broadcast(df) if fits_broadcast(df, max_bytes) else df.hint("merge")


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row work.

    A scan that already has more partitions than there are cores is not shuffled.
    """
    task_slots = get_task_slots(df.sparkSession)
    return df if df.rdd.getNumPartitions() > task_slots else df.repartition(task_slots)
