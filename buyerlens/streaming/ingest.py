"""Append incoming snapshots to the training store with exactly-once semantics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import DataStreamWriter

from buyerlens.functions.labels import is_valid_label
from buyerlens.operators.examples import labeled_examples, unpivot_labels
from buyerlens.settings import CATEGORIES, TEXT_FEATURES
from buyerlens.sources.snapshots import PARTITION_COLUMNS, read_snapshots
from buyerlens.sources.tables import read_partitioned
from buyerlens.sources.workspace import resolve_output_folder
from buyerlens.streaming.replay import replay, snapshot_feed

STORE_PARTITIONS = ("category", "grass_date")


def stream_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CATEGORIES,
    features: Sequence[str] = TEXT_FEATURES,
    output: str | None = None,
) -> DataFrame:
    """Append replayed snapshots to the training store exactly once, and return the store."""
    feed = snapshot_feed(
        read_snapshots(spark, data_dir), categories, ["user_id", *features]
    )
    output = resolve_output_folder(spark, output, "ingest")
    replay(
        partial(ingest_writers, categories=categories, features=features), output, feed
    )
    schema = labeled_examples(
        feed.table, categories, features, PARTITION_COLUMNS
    ).schema
    return read_partitioned(spark, f"{output}/examples", schema, STORE_PARTITIONS)


def ingest_writers(
    snapshots: DataFrame,
    output: str,
    categories: Sequence[str] = CATEGORIES,
    features: Sequence[str] = TEXT_FEATURES,
) -> list[DataStreamWriter]:
    """Append each (row, category) pair to ``examples``, or ``quarantine`` if its label is invalid.

    Quarantined rows keep all their columns, so that they can be repaired. Both outputs are file
    sinks, whose commit log hides the files of incomplete batches.
    """
    examples = labeled_examples(snapshots, categories, features, keep=PARTITION_COLUMNS)
    unpivoted_df = unpivot_labels(snapshots, categories, keep=["*"])
    invalid_df = unpivoted_df.where(isnull("label") | ~is_valid_label())
    sinks = {
        "examples": (examples, STORE_PARTITIONS),
        "quarantine": (invalid_df, ["category"]),
    }
    return [
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .options(
            path=f"{output}/{name}", checkpointLocation=f"{output}/progress/{name}"
        )
        for name, (df, partition_by) in sinks.items()
    ]
