"""The daily training job for snapshots and results stored in a catalog database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from buyerlens.functions.labels import get_categories
from buyerlens.plans.training.daily import CategoryResult, train_categories
from buyerlens.settings import (
    DATABASE,
    REGION,
    SNAPSHOT_TABLE,
    SPLITS,
    STARTING_DAY,
    Boosting,
    Lookback,
    TrainingRun,
)
from buyerlens.sources.catalog import CatalogTable, ensure_database_location
from buyerlens.sources.ledger import Ledger
from buyerlens.sources.models import model_folder
from buyerlens.sources.snapshots import PARTITION_COLUMNS, read_snapshots
from buyerlens.sources.tables import create_local_table

RESULT_TABLE = "training_results"

_RESULTS_SCHEMA = (
    "starting_day date, category string, status string, error string, model_path string, "
    "positives long, negatives long, "
    + ", ".join(
        f"{split}_{curve}_auc double" for split in SPLITS for curve in ("roc", "pr")
    )
)


def train_catalog_categories(
    spark: SparkSession,
    data_dir: str,
    database: str = DATABASE,
    table: str = SNAPSHOT_TABLE,
    starting_day: date | str = STARTING_DAY,
    boosting: Boosting = Boosting(),
    region: str = REGION,
    output: str | None = None,
) -> DataFrame:
    """Save the snapshots as a catalog table and train every category that has a label column."""
    source = CatalogTable(database, table)
    source.save(read_snapshots(spark, data_dir), PARTITION_COLUMNS)
    categories = get_categories(source.read(spark))
    run = TrainingRun(
        Lookback(starting_day), categories, boosting=boosting, region=region
    )
    return train_in_database(spark, source, run, output).select(
        "category",
        "positives",
        "negatives",
        isnotnull("model_path").alias("trained"),
        "validation_roc_auc",
        "test_roc_auc",
    )


def train_in_database(
    spark: SparkSession,
    source: CatalogTable,
    run: TrainingRun,
    output: str | None = None,
) -> DataFrame:
    """Train on a catalog table and overwrite the run's partition in its database's ``RESULT_TABLE``.

    If ``output`` is omitted, models and reports go to ``training`` under the database location.
    """
    output = output or f"{ensure_database_location(spark, source.database)}/training"
    results = train_categories(
        spark, source, run, output, Ledger(spark, f"{output}/ledger")
    )
    rows = [
        (
            run.day,
            category,
            *_to_result_row(result, model_folder(output, category, run.day)),
        )
        for category, result in results.items()
    ]
    records = create_local_table(spark, rows, _RESULTS_SCHEMA)
    CatalogTable(source.database, RESULT_TABLE).replace_partitions(
        records, ["starting_day"]
    )
    return records


def _to_result_row(result: CategoryResult, model_path: str) -> tuple:
    """Build a result row. A split's AUCs require both classes, and ``trained`` requires a model."""
    status, error, _ = result.outcome.ending
    if status == "trained" and not result.has_model:
        status = "skipped"
        error = "the train split lacks a class"
    evaluable_splits = {
        row.split
        for row in result.outcome.result or []
        if row.positives and row.negatives
    }
    aucs = [
        auc if split in evaluable_splits else None
        for split in SPLITS
        for auc in result.areas(split)
    ]
    class_counts = result.count("positives"), result.count("negatives")
    return status, error, model_path if result.has_model else None, *class_counts, *aucs
