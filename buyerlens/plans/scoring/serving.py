"""Batch scoring of user profiles with saved models."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    explode,
    lag,
    lit,
)

from buyerlens.functions.logistic import margin_to_probability
from buyerlens.operators.ensembles import (
    MAX_COMPILED_BYTES,
    Ensembles,
    compute_serving_periods,
)
from buyerlens.operators.examples import split_features_by_type
from buyerlens.operators.layout import broadcast_if_small, ensure_min_partitions
from buyerlens.settings import CATEGORIES, FEATURES, REGION, STARTING_DAY, as_day
from buyerlens.sources.snapshots import read_period
from buyerlens.sources.tables import (
    materialize_locally,
    distinct_values,
    read_partitioned,
    read_table,
    replace_partitions,
)
from buyerlens.sources.workspace import (
    checkpoint,
    leaves_no_scratch,
    resolve_output_folder,
)

# (date join key, model join key, output column) for each mean score in the shift attribution.
_MEANS = (
    ("previous_day", "previous_model_id", "mean_before"),
    ("grass_date", "previous_model_id", "mean_same_model"),
    ("grass_date", "model_id", "mean_after"),
)


@leaves_no_scratch
def score_daily_snapshots(
    spark: SparkSession,
    data_dir: str,
    after: date | str = STARTING_DAY,
    until: date | str = date.max,
    categories: Sequence[str] = CATEGORIES,
    features: Sequence[str] = FEATURES,
    region: str = REGION,
    output: str | None = None,
    max_model_bytes: int = MAX_COMPILED_BYTES,
) -> DataFrame:
    """Score each day in ``(after, until]`` with each category's latest model from before that day.

    Scores are partitioned by category and day, so rescoring a day overwrites only its partitions.
    For long date ranges, models are processed in batches sized by ``max_model_bytes``, and each
    batch reads only the days it serves.
    """
    after, until = as_day(after), as_day(until)
    saved_models = read_table(spark, data_dir, "saved_models").where(
        col("category").isin(*categories)
    )
    periods = compute_serving_periods(saved_models).where(
        (_last_serving_day() > after) & (col("model_day") < until)
    )
    snapshots = read_period(spark, data_dir, after + timedelta(1), until, region)
    nodes = read_table(spark, data_dir, "model_nodes")
    features_by_type = split_features_by_type(snapshots, features)
    output = resolve_output_folder(spark, output, "scores")
    partition_columns = ["category", "grass_date"]
    for batch in Ensembles(
        periods, nodes, *features_by_type, max_model_bytes
    ).in_turns():
        scores = _compute_served_scores(snapshots, batch)
        replace_partitions(scores, output, partition_columns)
    return read_partitioned(spark, output, scores.schema, partition_columns)


@leaves_no_scratch
def attribute_score_shift(
    spark: SparkSession, data_dir: str, region: str = REGION
) -> DataFrame:
    """Attribute the daily shift in each category's mean score to data drift and model changes.

    Only the profiles change from ``mean_before`` to ``mean_same_model``, and only the model changes
    from ``mean_same_model`` to ``mean_after``. A day is scored twice only if its model changed.
    """
    snapshots = read_period(spark, data_dir, date.min, date.max, region)
    day = col("grass_date")
    days = explode(lit(distinct_values(snapshots, "grass_date")).cast("array<date>"))
    periods = compute_serving_periods(read_table(spark, data_dir, "saved_models"))
    serving_models = periods.withColumn("grass_date", days).where(_is_serving_on(day))
    category_window = Window.partitionBy("category").orderBy("grass_date")
    schedule = checkpoint(
        serving_models.select(
            "category",
            "grass_date",
            lag("grass_date").over(category_window).alias("previous_day"),
            lag("model_id").over(category_window).alias("previous_model_id"),
            "model_id",
        )
    )
    model_ids = array_distinct(array_compact(array("previous_model_id", "model_id")))
    day_model_pairs = broadcast_if_small(
        schedule.select("grass_date", explode(model_ids).alias("model_id"))
    )
    models = schedule.select("category", "model_id").distinct()
    ensembles = Ensembles(models, read_table(spark, data_dir, "model_nodes"))
    profiles = ensure_min_partitions(snapshots.select(day, *ensembles.features)).join(
        day_model_pairs, "grass_date"
    )
    mean_probability = avg(margin_to_probability(col("margin")))
    scored = ensembles.with_margin(profiles, rounded=False)
    mean_scores = checkpoint(
        scored.groupBy("grass_date", "model_id").agg(mean_probability)
    )

    shifts = schedule
    for *join_keys, name in _MEANS:
        shifts = shifts.join(mean_scores.toDF(*join_keys, name), join_keys)
    return materialize_locally(
        shifts.select(*schedule.columns, *[name for *_, name in _MEANS])
    )


def _compute_served_scores(snapshots: DataFrame, ensembles: Ensembles) -> DataFrame:
    day = col("grass_date")
    periods = ensembles.models.collect()
    date_ranges = {
        (period.model_day, period.replaced_on or date.max) for period in periods
    }
    is_served = reduce(
        or_, [(day > start) & (day <= end) for start, end in date_ranges], lit(False)
    )
    categories = lit(sorted({period.category for period in periods})).cast(
        "array<string>"
    )
    profiles = ensure_min_partitions(
        snapshots.where(is_served).select("user_id", day, *ensembles.features)
    )
    profile_model_pairs = ensembles.pair(
        profiles.withColumn("category", explode(categories))
    )
    serving_pairs = profile_model_pairs.where(_is_serving_on(day))
    return ensembles.with_margin(serving_pairs).select(
        "user_id",
        "grass_date",
        "category",
        "model_id",
        "margin",
        margin_to_probability(col("margin")).alias("probability"),
        (col("margin") > 0).cast("int").alias("prediction"),
    )


def _last_serving_day() -> Column:
    return coalesce("replaced_on", lit(date.max))


def _is_serving_on(day: Column) -> Column:
    return (col("model_day") < day) & (day <= _last_serving_day())
