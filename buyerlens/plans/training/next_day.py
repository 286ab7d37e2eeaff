"""Jobs that train a model and score the day after its training window."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from buyerlens.functions.labels import class_counts, parse_label, with_all_labels
from buyerlens.operators.boosting import (
    InsufficientTrainingDataError,
    fit_model,
    score,
    score_by_cell,
)
from buyerlens.operators.examples import (
    select_category_rows,
    get_distinct_examples,
    resolve_feature_names,
)
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.operators.splitting import (
    to_training_sets,
    compute_downsampling_fractions,
    split_examples,
)
from buyerlens.operators.windows import in_lookback
from buyerlens.plans.tasks import attempt_training
from buyerlens.plans.training.single import fit_if_possible, read_splits
from buyerlens.settings import LIGHT_BOOSTING, TRAIN_ONLY, TrainingRun
from buyerlens.sources.files import partition_folder
from buyerlens.sources.models import load_model, model_folder, save_model
from buyerlens.sources.snapshots import read_days, read_period
from buyerlens.sources.tables import (
    read_partitioned,
    replace_partitions,
    replace_table,
    create_local_table,
)
from buyerlens.sources.workspace import (
    Scratch,
    leaves_no_scratch,
    resolve_output_folder,
    stage,
)
from buyerlens.threads import run_in_parallel

REGION_RUN = TrainingRun(
    categories=["category2"], sampling=TRAIN_ONLY, boosting=LIGHT_BOOSTING
)

_REGION_OUTCOMES_SCHEMA = (
    "starting_day date, category string, grass_region string, status string, error string, "
    "duration_s double"
)


def fit_save_reload_score(
    spark: SparkSession,
    data_dir: str,
    run: TrainingRun = TrainingRun(categories=["category2"]),
    output: str | None = None,
) -> DataFrame:
    """Fit, save and reload a model, then score the next day's profiles with the reloaded model.

    Fails if the fitted and reloaded models score any profile differently. Scores are null when
    there is no training data.
    """
    model_path = model_folder(
        resolve_output_folder(spark, output, "training"), run.category, run.day
    )
    with Scratch(spark):
        train_df = to_training_sets(read_splits(spark, data_dir, run)).train
        fitted_model, loaded_model = fit_if_possible(train_df, run), None
    if fitted_model is not None:
        save_model(spark, fitted_model, model_path, run.boosting)
        loaded_model = load_model(spark, model_path)

    next_day_df = read_days(spark, data_dir, [run.lookback.next_day], run.region)
    profiles = select_category_rows(
        with_all_labels(next_day_df, run.categories), run.category, run.features
    )
    with Scratch(spark) as scratch:
        expected_margin = col("margin").alias("expected")
        expected_df = score_by_cell(fitted_model, profiles).select(
            *profiles.columns, expected_margin
        )
        scores = scratch.keep(
            score_by_cell(loaded_model, expected_df).drop(
                *resolve_feature_names(run.features)
            )
        )
    if n_mismatches := scores.where(col("margin") != col("expected")).count():
        raise RuntimeError(
            f"the loaded model scores {n_mismatches} profiles unlike the fitted one"
        )
    return scores.select("user_id", "label", "probability", "prediction")


@leaves_no_scratch
def train_region_models(
    spark: SparkSession,
    data_dir: str,
    run: TrainingRun = REGION_RUN,
    output: str | None = None,
) -> DataFrame:
    """Train one model per region and use it to score that region's next-day profiles.

    Writes models to ``models/<region>/<category>/<day>/model``, scores to ``region_scores``, and
    each region's training status to ``region_outcomes``. Each fit runs as a distributed job, so
    regions can be of any size.
    """
    output = resolve_output_folder(spark, output, "region-training")
    category_partition = partition_folder("category", run.category)
    scores_root = f"{output}/region_scores/{category_partition}/model_day={run.day}"
    partition_cols = ["grass_region"]
    next_day = run.lookback.next_day
    snapshots = read_period(spark, data_dir, run.lookback.first_day, next_day)
    window_df = snapshots.where(in_lookback(run.lookback))
    examples = stage(
        get_distinct_examples(window_df, [run.category], run.features, partition_cols),
        *partition_cols,
    )
    fractions = broadcast_if_small(
        compute_downsampling_fractions(examples, partition_cols, run.sampling.np_ratio)
    )
    train_df = to_training_sets(split_examples(examples, fractions, run.sampling)).train

    output_cols = [
        *partition_cols,
        "user_id",
        parse_label(snapshots, run.category).alias("label"),
    ]
    profiles = snapshots.where(col("grass_date") == next_day)
    profiles = stage(
        profiles.select(*output_cols, *resolve_feature_names(run.features)),
        *partition_cols,
    )
    # Include regions that only appear on the next day and so have no training examples.
    all_regions_df = examples.unionByName(
        profiles.select(*partition_cols), allowMissingColumns=True
    )
    counts = {
        row.grass_region: row
        for row in all_regions_df.groupBy(*partition_cols)
        .agg(*class_counts())
        .collect()
    }
    score_paths = {
        region: f"{scores_root}/{partition_folder(*partition_cols, region)}"
        for region in counts
    }

    def train_region(region: str) -> PipelineModel:
        positives = counts[region].positives
        negatives = counts[region].negatives
        if not (positives and negatives):
            raise InsufficientTrainingDataError(
                f"{positives} positives and {negatives} negatives"
            )
        model = fit_model(
            train_df.where(col("grass_region") == region), run.features, run.boosting
        )
        save_model(
            spark,
            model,
            model_folder(output, region, run.category, run.day),
            run.boosting,
        )
        return model

    def train_and_score(region: str) -> tuple:
        outcome = attempt_training(region, train_region)
        scores = _score_profiles(
            outcome.result, profiles.where(col("grass_region") == region)
        )
        replace_table(scores.drop(*partition_cols), score_paths[region])
        return run.day, run.category, region, *outcome.ending

    outcome_rows = run_in_parallel(spark, train_and_score, counts).values()
    outcomes_df = create_local_table(spark, outcome_rows, _REGION_OUTCOMES_SCHEMA)
    replace_partitions(
        outcomes_df, f"{output}/region_outcomes", ["starting_day", "category"]
    )
    schema = _score_profiles(None, profiles).schema
    return read_partitioned(
        spark, scores_root, schema, partition_cols, list(score_paths.values())
    )


def _score_profiles(model: PipelineModel | None, profiles: DataFrame) -> DataFrame:
    has_model = lit(model is not None).alias("has_model")
    scores = score(model, profiles)
    return scores.select("grass_region", "user_id", "label", has_model, "probability")
