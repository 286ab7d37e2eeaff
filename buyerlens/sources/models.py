"""Model persistence: MLlib pipelines in folders like ``<category>/<day>/model``, and model tables."""

import json
import secrets
from dataclasses import asdict
from datetime import date, datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from buyerlens.settings import Boosting
from buyerlens.sources import files
from buyerlens.sources.tables import read_partitioned, create_local_table, table_path

_COMPLETION_MARKER = "_COMPLETE"
_SETTINGS_FILE = "settings.json"
_SAVE_METADATA_FILE = "stamp.json"


class TableModel(NamedTuple):
    """A saved model as represented in the model tables."""

    model_id: int
    category: str
    model_day: date
    saved_at: datetime
    settings: Boosting
    nodes: DataFrame


def model_folder(output: str, *names: object) -> str:
    """Build ``<output>/models/<names...>/model``, preventing path traversal by names from data."""
    return "/".join([output, "models", *map(files.plain_folder, names), "model"])


def save_model(
    spark: SparkSession, model: PipelineModel, folder: str, settings: Boosting
) -> None:
    """Write the model to a staging folder with a new id and timestamp, then move it to ``folder``.

    An existing model is moved to ``<folder>.replaced-<new id>``; deleting it is up to its owner.
    """
    now = spark.sql("SELECT localtimestamp()").collect()[0][0]
    metadata = {"model_id": secrets.randbits(63), "saved_at": now.isoformat()}
    staging_folder = f"{folder}.draft-{metadata['model_id']}"
    try:
        model.save(staging_folder)
        files.write_text(
            spark, f"{staging_folder}/{_SETTINGS_FILE}", json.dumps(asdict(settings))
        )
        files.write_text(
            spark, f"{staging_folder}/{_SAVE_METADATA_FILE}", json.dumps(metadata)
        )
        if files.exists(spark, folder):
            files.move(spark, folder, f"{folder}.replaced-{metadata['model_id']}")
        files.move(spark, staging_folder, folder)
    finally:
        files.remove_folder(spark, staging_folder)
    # Write the marker last: on an object store, a move is a non-atomic copy.
    files.write_text(spark, f"{folder}/{_COMPLETION_MARKER}")


def is_saved(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{_COMPLETION_MARKER}")


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the self-contained pipeline in ``folder``, including its feature encoding."""
    if not is_saved(spark, folder):
        raise FileNotFoundError(f"no completely saved model in {folder}")
    return PipelineModel.load(folder)


def load_settings(spark: SparkSession, folder: str) -> Boosting:
    """Load the hyperparameters that the model in ``folder`` was fitted with."""
    return Boosting(**_read_json(spark, f"{folder}/{_SETTINGS_FILE}"))


def load_save_metadata(spark: SparkSession, folder: str) -> tuple[int, datetime]:
    """Load the id and save timestamp of the model in ``folder``."""
    metadata = _read_json(spark, f"{folder}/{_SAVE_METADATA_FILE}")
    return metadata["model_id"], datetime.fromisoformat(metadata["saved_at"])


def read_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of tree nodes that MLlib wrote for the pipeline's last stage."""
    last_stage = files.list_names(spark, f"{folder}/stages", "[0-9]*")[-1]
    return spark.read.parquet(f"{folder}/stages/{last_stage}/data")


def append_to_model_tables(data_dir: str, model: TableModel) -> None:
    """Append a model to ``model_nodes`` and ``saved_models``. Not safe for concurrent writers.

    Nodes are written first, so an interrupted job never registers a model with missing trees. The
    append is idempotent: a table that already contains the model is skipped.
    """
    params = struct(
        lit(model.settings.max_depth).alias("max_depth"),
        lit(model.settings.max_iter).alias("max_iter"),
        lit(model.settings.max_bins).alias("max_bins"),
        lit(model.settings.min_instances).alias("min_instances_per_node"),
    )
    spark = model.nodes.sparkSession
    metadata_df = create_local_table(
        spark,
        [(model.model_id, model.category, model.model_day, model.saved_at)],
        "model_id long, category string, model_day date, saved_at timestamp_ntz",
    )
    dfs_by_table = {
        "model_nodes": model.nodes,
        "saved_models": metadata_df.withColumn("model_params", params),
    }
    for table, df in dfs_by_table.items():
        path = table_path(data_dir, table)
        existing_df = read_partitioned(spark, path, df.select("model_id").schema, [])
        if existing_df.where(col("model_id") == model.model_id).isEmpty():
            df.write.mode("append").parquet(path)


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first().value)
