"""Read and write partitioned and unpartitioned Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from buyerlens.functions.values import quoted
from buyerlens.sources import files


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a partitioned folder."""
    return spark.read.parquet(table_path(data_dir, name))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of job parameters or results that needs no Python worker to read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_locally(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame on the driver so that it no longer depends on its inputs."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def distinct_values(df: DataFrame, col_name: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a date."""
    return sorted(value for (value,) in df.select(col_name).distinct().collect())


def require_columns(
    columns: Sequence[str], required: Iterable[str], source: str
) -> None:
    """Raise a ValueError listing any ``required`` columns that are missing from ``source``."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _write(df, path, partition_by, "dynamic")


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Overwrite the whole table with ``df``. Disable ``rebalance`` to skip the pre-write shuffle."""
    _write(df, path, partition_by, "static", rebalance)


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Read a partitioned table, or only the given ``folders``, with an explicit ``schema``.

    A missing table is read as empty. Partition columns must never be null: Spark writes empty
    strings to the null partition, and this function converts them back to empty strings.
    """
    if folders is None:
        folders = [path] if files.exists(spark, path) else []
    if not folders:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(*null_cols)
    df = spark.read.schema(schema).option("basePath", path).parquet(*folders)
    fill_values = {
        name: ""
        for name in partition_by
        if isinstance(schema[name].dataType, StringType)
    }
    df = df.select(*map(quoted, schema.names))
    return df.fillna(fill_values) if fill_values else df


def overwrite_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite the partitions present in ``df`` and read back the whole table."""
    replace_partitions(df, path, partition_by)
    return read_partitioned(df.sparkSession, path, df.schema, partition_by)


def _write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    rebalance: bool = True,
) -> None:
    if partition_by and rebalance:
        # Rebalance to write each small partition as one file and split large ones across tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.partitionBy(*partition_by).mode("overwrite")
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(path)
