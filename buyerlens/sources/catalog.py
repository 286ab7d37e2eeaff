"""Tables in the session catalog, accessed by name instead of by path.

Data files are stored under the database location, which defaults to the warehouse directory. Tables
are registered as external tables at that path, so a session with an in-memory catalog can overwrite
those written by an earlier session.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from buyerlens.functions.values import quoted
from buyerlens.sources import files
from buyerlens.sources.tables import replace_partitions


@dataclass(frozen=True)
class CatalogTable:
    database: str
    table: str

    @property
    def name(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.table)}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table by its unqualified name, temporarily switching to its database."""
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(quoted(self.database))
        try:
            return spark.table(quoted(self.table))
        finally:
            spark.catalog.setCurrentDatabase(previous_database)

    def save(
        self, df: DataFrame, partition_by: Sequence[str], base_dir: str | None = None
    ) -> None:
        """Overwrite the table, writing under ``base_dir`` (the database location by default)."""
        spark = df.sparkSession
        writer = (
            df.hint("rebalance", *partition_by)
            .write.mode("overwrite")
            .format("parquet")
        )
        writer.option("path", self._path(spark, base_dir)).partitionBy(*partition_by)
        writer.saveAsTable(self.name)
        schema_diff = set(df.dtypes) ^ set(spark.table(self.name).dtypes)
        if schema_diff:
            raise ValueError(
                f"the catalog changed columns of {self.name}: {sorted(schema_diff)}"
            )

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df``, creating the table if needed."""
        spark = df.sparkSession
        path = self._path(spark)
        partition_cols_sql = ", ".join(map(quoted, partition_by))
        replace_partitions(df, path, partition_by)
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({df.schema.toNullable().toDDL()}) "
            f"USING parquet PARTITIONED BY ({partition_cols_sql}) LOCATION '{escaped_path}'"
        )
        spark.catalog.recoverPartitions(self.name)

    def _path(self, spark: SparkSession, base_dir: str | None = None) -> str:
        database_location = ensure_database_location(spark, self.database)
        return f"{base_dir or database_location}/{files.plain_folder(self.table)}"


def ensure_database_location(spark: SparkSession, database: str) -> str:
    """Return the location of ``database``, creating it in the warehouse if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    return spark.catalog.getDatabase(quoted(database)).locationUri


def resolve_snapshot_source(
    data_dir: str, database: str, table: str | None
) -> str | CatalogTable:
    """Return the snapshot source: the catalog table if one is given, otherwise ``data_dir``."""
    return CatalogTable(database, table) if table else data_dir
