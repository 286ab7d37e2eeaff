"""Score incoming profiles and evaluate served scores against delayed labels."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from buyerlens.functions.logistic import margin_to_probability
from buyerlens.operators.audiences import SCORING_KEYS, in_audience, filter_valid_scores
from buyerlens.operators.ensembles import Ensembles, get_latest_models
from buyerlens.operators.examples import labeled_examples
from buyerlens.operators.layout import ensure_min_partitions
from buyerlens.operators.metrics import confusion_counts
from buyerlens.settings import CATEGORIES, REGION
from buyerlens.sources.snapshots import PARTITION_COLUMNS, read_snapshots
from buyerlens.sources.tables import read_partitioned, read_table, replace_partitions
from buyerlens.sources.versioned import VersionedTable
from buyerlens.sources.workspace import resolve_output_folder
from buyerlens.streaming.landing import create_batch_writer
from buyerlens.streaming.replay import Feed, replay, snapshot_feed
from buyerlens.streaming.state import KeyedState

DELIVERY_COLUMNS = ("user_id", *PARTITION_COLUMNS, "delivery_no")

_SCORE_SCHEMA = "category string, model_id long, probability double"


def stream_score_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the late deliveries through each category's latest model and return all scores."""
    deliveries = read_table(spark, data_dir, "late_snapshots")
    latest_models = get_latest_models(
        read_table(spark, data_dir, "saved_models"), ["category"]
    )
    ensembles = Ensembles(latest_models, read_table(spark, data_dir, "model_nodes"))
    output = resolve_output_folder(spark, output, "delivery-scores")
    feed = snapshot_feed(deliveries, [], [*DELIVERY_COLUMNS, *ensembles.features])
    replay(partial(score_writer, ensembles=ensembles), output, feed)
    fields = [
        *deliveries.select(*DELIVERY_COLUMNS).schema,
        *StructType.fromDDL(_SCORE_SCHEMA),
    ]
    return read_partitioned(spark, f"{output}/scores", StructType(fields), ["category"])


def score_writer(
    profiles: DataFrame,
    output: str,
    ensembles: Ensembles,
    keep: Sequence[str] = DELIVERY_COLUMNS,
) -> DataStreamWriter:
    """Score each profile with each model and write the results to ``scores/category=/batch_id=``.

    A retried batch overwrites its own partitions, so scores are never duplicated.
    """
    categories = ensembles.models.agg(collect_set("category")).collect()[0][0]
    category_col = explode(lit(categories).cast("array<string>"))

    def write_scores(batch_df: DataFrame, batch_id: int) -> None:
        paired_df = ensembles.pair(
            ensure_min_partitions(batch_df).withColumn("category", category_col)
        )
        scores = ensembles.with_margin(paired_df).select(
            *keep,
            "category",
            "model_id",
            margin_to_probability(col("margin")).alias("probability"),
            lit(batch_id).alias("batch_id"),
        )
        replace_partitions(scores, f"{output}/scores", ["category", "batch_id"])

    return create_batch_writer(
        profiles.select(*keep, *ensembles.features), write_scores, output
    )


def stream_score_outcomes(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CATEGORIES,
    region: str = REGION,
    output: str | None = None,
) -> DataFrame:
    """Match replayed scores with replayed labels and return daily confusion matrix counts."""
    output = resolve_output_folder(spark, output, "outcomes")
    replay(
        partial(outcome_writer, categories=categories, region=region),
        output,
        Feed(read_table(spark, data_dir, "served_scores"), "scored_at"),
        snapshot_feed(read_snapshots(spark, data_dir), categories, ["user_id"]),
    )
    return confusion_table(spark, output).read()


def confusion_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = "category string, score_day date, tp long, fp long, fn long, tn long"
    return VersionedTable(spark, f"{output}/confusion", schema)


def outcome_writer(
    served_scores: DataFrame,
    snapshots: DataFrame,
    output: str,
    categories: Sequence[str] = CATEGORIES,
    region: str = REGION,
) -> DataStreamWriter:
    """Maintain a confusion matrix per category and day for users with both a score and a label.

    ``picked`` is true if any score exceeds 0.5, and ``bought`` if any label is 1. The streams are
    unioned and aggregated into these flags because a join would produce a Cartesian product of the
    guest account's scores and labels. A later row can move a user to another cell of the matrix.
    """
    spark = snapshots.sparkSession
    key_cols = ["user_id", *SCORING_KEYS]
    valid_scores = filter_valid_scores(served_scores).where(
        col("category").isin(*categories)
    )
    predictions = valid_scores.select(*key_cols, in_audience().alias("picked"))
    valid_snapshots = snapshots.where(
        (col("grass_region") == region) & isnotnull("user_id")
    )
    labels = labeled_examples(
        valid_snapshots, categories, [], keep=["grass_date"]
    ).selectExpr(
        "category", "grass_date AS score_day", "user_id", "label = 1 AS bought"
    )
    events = predictions.unionByName(labels, allowMissingColumns=True)
    flag_aggs = {name: F.max(name) for name in ("picked", "bought")}
    state = KeyedState(events, f"{output}/cases", "score_day", **flag_aggs)
    table = confusion_table(spark, output)

    def count_outcomes(state_df: DataFrame) -> DataFrame:
        matched_df = state_df.dropna(subset=list(flag_aggs))
        return matched_df.groupBy(*SCORING_KEYS).agg(
            *confusion_counts(col("picked"), col("bought"))
        )

    def update_confusion_matrix(batch_df: DataFrame, batch_id: int) -> None:
        state.add(batch_df, batch_id)
        change = state.change_by(batch_df, batch_id)
        table.replace(
            change.applied_to(table.read(), SCORING_KEYS, count_outcomes), batch_id
        )

    return create_batch_writer(events, update_confusion_matrix, output)
