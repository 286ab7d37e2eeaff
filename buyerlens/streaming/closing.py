"""Determine which snapshot days are complete, based on the rows received so far.

The watermark is derived from stored row counts per arrival date. It advances to a date only when a
quorum of rows was loaded on it, so a few rows with bad timestamps cannot close a day, and it does
not depend on micro-batch boundaries.
"""

from collections import Counter
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from buyerlens.sources.versioned import VersionedTable

# The quorum is a share of the row count that last advanced the watermark, with a fixed minimum.
QUORUM_SHARE, MIN_QUORUM = 0.01, 5


class ClosedDay(NamedTuple):
    """A snapshot ``day`` that is considered complete with the rows loaded up to ``closed_on``."""

    closed_on: date
    day: date


def arrived_on() -> Column:
    return col("loaded_at").cast("date")


class ArrivalTracker:
    """Track row counts per snapshot day and arrival date, stored under ``root``.

    A day stays open for ``days_open`` days, or until its first row arrives if that is later.
    """

    def __init__(self, spark: SparkSession, root: str, days_open: int) -> None:
        self._counts = VersionedTable(
            spark, root, "grass_date date, arrived_on date, n_rows long"
        )
        self._open_for = timedelta(days_open)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the counts. Replaying the last batch is a no-op."""
        keys = ["grass_date", "arrived_on"]
        arrivals = batch_df.select("grass_date", arrived_on(), lit(1))
        totals = (
            self._counts.read()
            .union(arrivals)
            .groupBy(*keys)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        self._counts.replace(totals, batch_id)

    def closed_days(self) -> list[ClosedDay]:
        """Return all days closed by the watermark, ordered by closing date."""
        arrival_counts, first_arrivals = Counter(), {}
        for day, arrival, n_rows in self._counts.read().dropna().collect():
            arrival_counts[arrival] += n_rows
            first_arrivals[day] = min(arrival, first_arrivals.get(day, arrival))

        watermark, quorum = date.min, MIN_QUORUM
        for arrival, n_rows in sorted(arrival_counts.items()):
            if n_rows >= quorum:
                watermark, quorum = arrival, max(QUORUM_SHARE * n_rows, MIN_QUORUM)
        return sorted(
            ClosedDay(max(day + self._open_for, first_arrival), day)
            for day, first_arrival in first_arrivals.items()
            if watermark - day > self._open_for and watermark > first_arrival
        )
