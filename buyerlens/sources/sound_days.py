"""Process a window of snapshots, tolerating missing or invalid daily partitions.

An invalid partition is skipped entirely and reported. Spark's ``ignoreCorruptFiles`` would instead
silently keep whichever part of it is readable.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buyerlens.functions.labels import label_name
from buyerlens.sources.day_folders import (
    SPARK_ERRORS,
    DayPartition,
    parse_file_error,
    validate_by_full_scan,
)
from buyerlens.sources.snapshots import PARTITION_COLUMNS, Source, find_store, read_days
from buyerlens.sources.workspace import stage

logger = logging.getLogger(__name__)


class ReadFailure(NamedTuple):
    """Why a day was skipped (``missing``, ``unreadable`` or ``bad_columns``), with error details."""

    status: str
    error: str


@dataclass(frozen=True)
class ReadRequest:
    """The region, days and columns (``required``, ``optional`` and labels) to read.

    ``at_scan`` is a transformation that must be applied directly to the file scan.
    """

    region: str
    days: Sequence[date]
    categories: Sequence[str]
    required: Sequence[str] = ()
    optional: Sequence[str] = ()
    at_scan: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        labels = map(label_name, self.categories)
        return [*PARTITION_COLUMNS, *self.required, *self.optional, *labels]


@dataclass(frozen=True)
class ValidDays:
    """The requested ``rows`` of valid days, and read failures (``faults``) by day and category."""

    rows: DataFrame
    faults: dict[tuple[date, str], ReadFailure] = field(default_factory=dict)
    from_folders: bool = False


def with_sound_days[Result](
    spark: SparkSession,
    source: Source,
    request: ReadRequest,
    process: Callable[[ValidDays], Result],
) -> Result:
    """Run ``process`` on the valid days. It must finish reading its input before it returns.

    Parquet footers are always checked. Data pages are validated only if ``process`` fails with a
    file error: each partition is then fully scanned, and ``process`` is retried without the corrupt
    ones. An unpartitioned table is first staged as partitions, so that it is scanned only once.
    """
    store = find_store(spark, source)
    if store is None:
        df = _project_scan(
            read_days(spark, source, request.days, request.region), request
        )
        return process(
            ValidDays(stage(df, *PARTITION_COLUMNS) if isinstance(source, str) else df)
        )

    def read_valid_days(partitions: Sequence[DayPartition]) -> ValidDays:
        valid = [
            partition
            for partition in partitions
            if not _check_partition(partition, request.required)
        ]
        return ValidDays(
            _project_scan(store.read(valid), request),
            _collect_read_failures(partitions, request),
            True,
        )

    candidates = store.open_folders((request.region, day) for day in request.days)
    try:
        return process(read_valid_days(candidates))
    except SPARK_ERRORS as error:
        validated = (
            validate_by_full_scan(spark, candidates, request.columns)
            if parse_file_error(error)
            else candidates
        )
        if validated == candidates:
            raise
    return process(read_valid_days(validated))


def _project_scan(scan_df: DataFrame, request: ReadRequest) -> DataFrame:
    pruned_df = scan_df.drop(*set(scan_df.columns).difference(request.columns))
    return request.at_scan(pruned_df) if request.at_scan else pruned_df


def _collect_read_failures(
    partitions: Sequence[DayPartition], request: ReadRequest
) -> dict[tuple[date, str], ReadFailure]:
    by_day = {partition.day: partition for partition in partitions}
    failures = {}
    for day in request.days:
        for category in request.categories:
            if day not in by_day:
                failures[day, category] = ReadFailure(
                    "missing", "there is no folder with files"
                )
            elif failure := _check_partition(
                by_day[day], [*request.required, label_name(category)]
            ):
                logger.warning("Skipping %s for %s: %s", day, category, failure.error)
                failures[day, category] = failure
    return failures


def _check_partition(
    partition: DayPartition, required_cols: Sequence[str]
) -> ReadFailure | None:
    if partition.error:
        return ReadFailure("unreadable", partition.error)
    missing = [name for name in required_cols if name not in partition.layout]
    return (
        ReadFailure("bad_columns", f"the files lack {', '.join(missing)}")
        if missing
        else None
    )
