"""Publish fitted models to the model tables read by the scoring, explanation and refresh jobs."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from buyerlens.functions.logistic import MARGIN_DECIMALS
from buyerlens.operators.binning import FeatureBins
from buyerlens.operators.boosting import score_by_cell
from buyerlens.operators.ensembles import Ensembles
from buyerlens.operators.examples import resolve_feature_names
from buyerlens.operators.layout import get_task_slots
from buyerlens.operators.model_export import compute_gain_shares, to_node_rows
from buyerlens.plans.training.backfill import backfill_models
from buyerlens.settings import TrainingRun
from buyerlens.sources import models
from buyerlens.sources.snapshots import read_days
from buyerlens.sources.tables import create_local_table
from buyerlens.sources.workspace import (
    checkpoint,
    leaves_no_scratch,
    resolve_output_folder,
)
from buyerlens.threads import run_in_parallel

_IMPORTANCES_SCHEMA = (
    "category string, model_day date, feature string, n_splits long, gain_share double"
)


@leaves_no_scratch
def publish_model_tables(
    spark: SparkSession,
    data_dir: str,
    run: TrainingRun = TrainingRun(),
    output: str | None = None,
) -> DataFrame:
    """Publish a run's models to the model tables and return their feature importances.

    Models missing from ``output`` are first backfilled using the daily training logic. Each model
    is appended once, with its ID and save timestamp, to ``saved_models`` and ``model_nodes`` in
    ``output``, but only if its node rows reproduce the pipeline's scores for the starting day.
    """
    output = resolve_output_folder(spark, output, "training")
    backfill_models(spark, data_dir, [run.day], run, output)
    profiles = read_days(spark, data_dir, [run.day], run.region)
    model_paths = {
        name: models.model_folder(output, name, run.day) for name in run.categories
    }

    def build_table_model(category: str) -> models.TableModel:
        path = model_paths[category]
        model_id, saved_at = models.load_save_metadata(spark, path)
        model = models.load_model(spark, path)
        settings = models.load_settings(spark, path)
        bins = FeatureBins.of_model(model)
        nodes = to_node_rows(
            models.read_trees(spark, path), model.stages[-1].treeWeights, bins
        )
        nodes = checkpoint(
            nodes.select(lit(model_id).cast("long").alias("model_id"), "*")
        )
        _require_equal_scores(model, bins, nodes, profiles)
        return models.TableModel(model_id, category, run.day, saved_at, settings, nodes)

    trained_categories = [
        category
        for category, path in model_paths.items()
        if models.is_saved(spark, path)
    ]
    importances = []
    for table_model in run_in_parallel(
        spark, build_table_model, trained_categories
    ).values():
        models.append_to_model_tables(output, table_model)
        gain_shares = compute_gain_shares(
            table_model.nodes, resolve_feature_names(run.features)
        ).drop("model_id")
        importances += [
            (table_model.category, table_model.model_day, *row)
            for row in gain_shares.collect()
        ]
    return create_local_table(spark, importances, _IMPORTANCES_SCHEMA)


def _require_equal_scores(
    model: PipelineModel, bins: FeatureBins, nodes: DataFrame, profiles: DataFrame
) -> None:
    placeholder_category = lit("").alias("category")
    model_df = nodes.select("model_id", placeholder_category).distinct()
    ensembles = Ensembles(
        model_df, nodes, texts=list(bins.words), numbers=list(bins.bounds)
    )
    distinct_profiles = profiles.groupBy(*bins.features).agg(
        count("*").alias("_copies")
    )
    expected_df = score_by_cell(model, distinct_profiles).select(
        placeholder_category,
        *distinct_profiles.columns,
        col("margin").alias("expected"),
    )
    repartitioned_df = expected_df.repartition(
        get_task_slots(nodes.sparkSession), *bins.features
    )
    comparison_df = ensembles.with_margin(
        ensembles.pair(repartitioned_df), rounded=False
    )
    mismatches = comparison_df.where(
        F.abs(col("margin") - col("expected")) > 10**-MARGIN_DECIMALS
    )
    if n_mismatches := mismatches.agg(F.sum("_copies")).collect()[0][0]:
        raise RuntimeError(
            f"the node rows score {n_mismatches} profiles unlike the pipeline"
        )
