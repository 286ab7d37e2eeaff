"""Read ``past_predictions``: examples scored by past runs, identified by category and run day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerlens.operators.metrics import is_valid_prediction
from buyerlens.sources.tables import read_table

RUN_KEY = ["category", "run_day"]
RUN_SPLIT_KEY = [*RUN_KEY, "split"]


def read_valid_predictions(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read predictions with label 0 or 1 and a valid probability, optionally for one ``split``."""
    predictions = read_table(spark, data_dir, "past_predictions").where(
        is_valid_prediction()
    )
    return predictions if split is None else predictions.where(col("split") == split)
