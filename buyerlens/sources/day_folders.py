"""Read daily partitions, handling schema evolution and corrupt files."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from buyerlens.functions.labels import LABEL_PREFIX, parse_label
from buyerlens.functions.values import quoted
from buyerlens.sources.tables import read_partitioned
from buyerlens.threads import run_in_parallel

PARTITION_TYPES = {"grass_region": StringType(), "grass_date": DateType()}
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Spark error conditions caused by bad input files rather than by the cluster or the query.
_FILE_ERROR_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|CANNOT_MERGE_SCHEMAS|UNABLE_TO_INFER_SCHEMA).*"
)

type Layout = dict[str, DataType]


@dataclass(frozen=True)
class DayPartition:
    """The partition for one region and day, with its column types or its read ``error``."""

    region: str
    day: date
    path: str
    layout: Layout | None = None
    error: str | None = None


def schema_to_layout(schema: StructType) -> Layout:
    return {
        field.name: field.dataType
        for field in schema
        if field.name not in PARTITION_TYPES
    }


def parse_file_error(error: Exception) -> str | None:
    """Return the line of a Spark error that reports a bad file, or None for other errors."""
    match = _FILE_ERROR_PATTERN.search(str(error))
    return match and match.group()


def with_layouts(
    spark: SparkSession, partitions: Sequence[DayPartition]
) -> list[DayPartition]:
    """Infer each partition's schema from all its file footers, also detecting truncated files."""

    def infer_layout(partition: DayPartition) -> DayPartition:
        schema = spark.read.option("mergeSchema", True).parquet(partition.path).schema
        return replace(partition, layout=schema_to_layout(schema))

    return _check_in_parallel(spark, infer_layout, partitions)


def validate_by_full_scan(
    spark: SparkSession, partitions: Sequence[DayPartition], columns: Sequence[str]
) -> list[DayPartition]:
    """Scan every value in ``columns`` to detect corrupt data in files with a valid footer."""

    def validate_partition(partition: DayPartition) -> DayPartition:
        selected_layout = {
            name: dtype for name, dtype in partition.layout.items() if name in columns
        }
        df = spark.read.schema(_layout_to_schema(selected_layout)).parquet(
            partition.path
        )
        df.write.format("noop").mode("overwrite").save()
        return partition

    return _check_in_parallel(spark, validate_partition, partitions)


def read_day_partitions(
    spark: SparkSession, root: str, partitions: Sequence[DayPartition]
) -> DataFrame:
    """Read one or more partitions and union them by name, filling missing columns with nulls.

    Partitions with compatible schemas share one scan. When column types conflict, labels are parsed
    to integers according to their source type, numeric columns are promoted to the widest type, and
    all other columns are cast to string.
    """
    groups: list[tuple[Layout, list[str]]] = []
    for partition in partitions:
        compatible_groups = (
            g for g in groups if g[0] | partition.layout == partition.layout | g[0]
        )
        group = next(compatible_groups, None)
        if group is None:
            groups.append(group := ({}, []))
        group[0].update(partition.layout)
        group[1].append(partition.path)

    types_by_column = defaultdict(set)
    for layout, _ in groups:
        for name, dtype in layout.items():
            types_by_column[name].add(dtype)
    scans = [
        _reconcile_types(scan_partitions(spark, root, *group), types_by_column)
        for group in groups
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)


def scan_partitions(
    spark: SparkSession, root: str, layout: Layout, paths: Sequence[str] | None
) -> DataFrame:
    """Read the partitions at ``paths``, or all under ``root``, using ``layout`` as the schema."""
    schema = _layout_to_schema(layout | PARTITION_TYPES)
    return read_partitioned(spark, root, schema, list(PARTITION_TYPES), paths)


def _reconcile_types(
    df: DataFrame, types_by_column: dict[str, set[DataType]]
) -> DataFrame:
    casts = {}
    for name in (name for name in df.columns if len(types_by_column.get(name, ())) > 1):
        if name.startswith(LABEL_PREFIX):
            casts[name] = parse_label(df, name.removeprefix(LABEL_PREFIX))
        elif not all(isinstance(dtype, NumericType) for dtype in types_by_column[name]):
            casts[name] = col(quoted(name)).cast("string")
    return df.withColumns(casts)


def _check_in_parallel(
    spark: SparkSession,
    check: Callable[[DayPartition], DayPartition],
    partitions: Sequence[DayPartition],
) -> list[DayPartition]:
    def check_partition(index: int) -> DayPartition:
        partition = partitions[index]
        try:
            return partition if partition.error else check(partition)
        except SPARK_ERRORS as error:
            if not parse_file_error(error):
                raise
            return replace(partition, error=parse_file_error(error))

    return list(
        run_in_parallel(spark, check_partition, range(len(partitions))).values()
    )


def _layout_to_schema(layout: Layout) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in layout.items()])
