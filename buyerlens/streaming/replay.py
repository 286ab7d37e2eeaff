"""Backfill a streaming job by replaying stored tables as landing files."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from buyerlens.functions.labels import label_name
from buyerlens.sources import files
from buyerlens.sources.snapshots import PARTITION_COLUMNS
from buyerlens.streaming.landing import (
    Writers,
    process_available_files,
    read_landing_stream,
)

REPLAY_BATCHES = 4


class Feed(NamedTuple):
    """A source table and the name of its arrival-time column."""

    table: DataFrame
    arrived_at: str


def snapshot_feed(
    snapshots: DataFrame, categories: Sequence[str], columns: Sequence[str]
) -> Feed:
    """Build a snapshot feed with only the partition, load-time, label and extra ``columns``."""
    required_cols = [
        *PARTITION_COLUMNS,
        "loaded_at",
        *columns,
        *map(label_name, categories),
    ]
    return Feed(snapshots.select(*dict.fromkeys(required_cols)), "loaded_at")


def replay(
    job: Callable[..., Writers],
    output: str,
    *feeds: Feed,
    n_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay all rows of ``feeds`` through ``job`` in batches, oldest first.

    ``job`` takes one stream per feed, followed by ``output``. It stops after each batch and is
    rebuilt halfway through to exercise checkpoint recovery before going live. Live files can use
    the same folders, ``<output>/feeds/<index>/landing``. Rerunning a replay adds no duplicates.
    """
    spark = feeds[0].table.sparkSession
    feeds_by_folder = {
        f"{output}/feeds/{index}": feed for index, feed in enumerate(feeds)
    }
    for folder, feed in feeds_by_folder.items():
        if not files.exists(spark, f"{folder}/landing"):
            _write_batches(feed, f"{folder}/waiting", n_batches)
            files.make_folder(spark, f"{folder}/landing")

    streams = [
        read_landing_stream(spark, f"{folder}/landing", feed.table.schema)
        for folder, feed in feeds_by_folder.items()
    ]
    for batch_range in (range(n_batches // 2), range(n_batches // 2, n_batches)):
        writers = job(*streams, output)
        for batch_index in batch_range:
            for folder in feeds_by_folder:
                _land_batch(spark, folder, batch_index)
            process_available_files(writers)


def _land_batch(spark: SparkSession, folder: str, batch_index: int) -> None:
    staging_path = f"{folder}/waiting/wave={batch_index}"
    if files.exists(spark, staging_path):
        files.move(spark, staging_path, f"{folder}/landing/{batch_index}")


def _write_batches(feed: Feed, folder: str, n_batches: int) -> None:
    """Write the table in similarly sized batches, split by arrival date, without shuffling it.

    Batches are written separately because a partitioned write sorts each task's input in memory.
    """
    day = col(feed.arrived_at).cast("date")
    row_counts = dict(sorted(feed.table.groupBy(day).count().dropna().collect()))
    total_rows = sum(row_counts.values())
    end_dates = {}
    for arrival_day, row_offset in zip(
        row_counts, accumulate(row_counts.values(), initial=0)
    ):
        end_dates[row_offset * n_batches // total_rows] = arrival_day
    batch_index = coalesce(
        *[when(day <= end_date, index) for index, end_date in end_dates.items()], lit(0)
    )
    for index in {0, *end_dates}:
        batch_df = feed.table.where(batch_index == index)
        if end_dates or not batch_df.isEmpty():
            batch_df.write.mode("overwrite").parquet(f"{folder}/wave={index}")
