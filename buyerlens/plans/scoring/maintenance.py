"""Maintain saved models: detect staleness, refresh leaf values and validate trees."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_sub, explode, lit, sequence, when

from buyerlens.operators.ensembles import get_latest_models
from buyerlens.operators.layout import broadcast_if_small, ensure_min_partitions
from buyerlens.operators.leaf_refresh import refit_leaves, with_new_leaves
from buyerlens.operators.model_checks import validate_models
from buyerlens.operators.unions import union_sources
from buyerlens.plans.scoring.inspection import read_ensembles, read_examples
from buyerlens.settings import REGION, Lookback
from buyerlens.sources.snapshots import read_days
from buyerlens.sources.tables import (
    distinct_values,
    read_table,
    replace_partitions,
    replace_table,
    table_path,
)
from buyerlens.sources.workspace import leaves_no_scratch, resolve_output_folder

# A model is stale once late-arriving rows exceed this percentage of the rows present at save time.
LATE_ROWS_PERCENT = 1


def models_needing_retraining(
    spark: SparkSession,
    data_dir: str,
    length: int = Lookback.length,
    region: str = REGION,
) -> DataFrame:
    """Flag stale models by the rows and days loaded into their window after they were last saved."""
    models = get_latest_models(
        read_table(spark, data_dir, "saved_models"), ["category", "model_day"]
    )
    window_day = explode(sequence(date_sub("model_day", length - 1), "model_day"))
    model_days = broadcast_if_small(
        models.select("model_id", "saved_at", window_day.alias("grass_date"))
    )
    days = distinct_values(model_days, "grass_date")
    tables = read_days(spark, data_dir, days, region), read_table(
        spark, data_dir, "late_snapshots"
    )
    load_counts = (
        union_sources(
            [
                table.select("grass_region", "grass_date", "loaded_at")
                for table in tables
            ]
        )
        .where((col("grass_region") == region) & col("grass_date").isin(days))
        .groupBy("grass_date", "loaded_at")
        .count()
    )
    on_time_count = when(col("loaded_at") <= col("saved_at"), col("count")).otherwise(0)
    counts_per_model = (
        load_counts.join(model_days, "grass_date")
        .groupBy("model_id", "grass_date")
        .agg(
            F.sum(on_time_count).alias("before"),
            F.sum(col("count") - on_time_count).alias("after"),
        )
        .groupBy("model_id")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            count_if(col("before") == 0).cast("int").alias("new_days"),
        )
    )
    exceeds_late_threshold = 100 * col("rows_after") > LATE_ROWS_PERCENT * col(
        "rows_before"
    )
    return (
        models.join(counts_per_model, "model_id", "left")
        .select("category", "model_day", *counts_per_model.columns)
        .fillna(0)
        .withColumn("retrain", (col("new_days") > 0) | exceeds_late_threshold)
    )


@leaves_no_scratch
def refresh_leaf_values(
    spark: SparkSession,
    data_dir: str,
    category: str = "category1",
    model_day: date | str = date(2020, 10, 22),
    lookback: Lookback = Lookback(),
    region: str = REGION,
    output: str | None = None,
) -> DataFrame:
    """Refit a saved model's leaf values on a newer window without growing new trees.

    The nodes are written to ``model_id=<id>/edition=refreshed``, alongside ``edition=original``.
    """
    ensembles = read_ensembles(spark, data_dir, [category], model_day)
    examples = read_examples(spark, data_dir, [category], lookback, region)
    leaves = refit_leaves(ensure_min_partitions(examples), ensembles)

    original_nodes = ensembles.nodes.drop("value").withColumn(
        "edition", lit("original")
    )
    refreshed_nodes = with_new_leaves(original_nodes, leaves).withColumn(
        "edition", lit("refreshed")
    )
    output = resolve_output_folder(spark, output, "refreshed-models")
    replace_partitions(
        original_nodes.unionByName(refreshed_nodes), output, ["model_id", "edition"]
    )
    return leaves


@leaves_no_scratch
def validate_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish saved models whose trees are all present and well formed, and quarantine the rest.

    Valid models are written unchanged to the tables in ``passed`` for the scoring jobs. Invalid
    models are written to ``quarantine`` with their validation result in ``verdict``.
    """
    output = resolve_output_folder(spark, output, "validated-models")
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("saved_models", "model_nodes")
    }
    replace_table(validate_models(*tables.values()), table_path(output, "verdicts"))
    validation_results = read_table(spark, output, "verdicts")
    lookup = broadcast_if_small(validation_results.select("model_id", "verdict"))
    is_valid = col("verdict") == "ok"
    # Write the nodes first so readers never see a published model without its trees.
    for name, df in reversed(tables.items()):
        with_verdict = df.join(lookup, "model_id")
        valid_rows = with_verdict.where(is_valid).select(df.columns)
        replace_table(valid_rows, table_path(f"{output}/passed", name))
        replace_table(
            with_verdict.where(~is_valid), table_path(f"{output}/quarantine", name)
        )
    return validation_results
