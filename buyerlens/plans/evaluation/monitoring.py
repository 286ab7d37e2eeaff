"""Same-day monitoring of the scoring service, before prediction quality can be evaluated."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    try_divide,
)

from buyerlens.operators.audiences import (
    SCORING_KEYS,
    in_audience,
    get_latest_scores,
    filter_valid_scores,
)
from buyerlens.operators.calibration import PROBABILITY_BINS, probability_bin
from buyerlens.operators.drift import population_stability_index
from buyerlens.operators.examples import unpivot_labels
from buyerlens.settings import REGION, SERVED_CATEGORIES
from buyerlens.sources.snapshots import read_period
from buyerlens.sources.tables import read_table


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each category's served scores since its previous day with scores.

    ``psi`` compares user shares across ten equal-width probability bins. A spike suggests a new
    model or a broken feature, and causes an unintended change in audience size.
    """
    bins = list(range(PROBABILITY_BINS))
    shares = array(
        *[count_if(col("bin") == bin_index) / count("*") for bin_index in bins]
    )
    category_window = Window.partitionBy("category").orderBy("score_day")
    return (
        get_latest_scores(read_table(spark, data_dir, "served_scores"))
        .withColumn("bin", probability_bin())
        .groupBy(*SCORING_KEYS)
        .agg(
            count("*").alias("n_users"),
            avg("probability").alias("mean_probability"),
            (count_if(in_audience()) / count("*")).alias("audience_share"),
            map_from_arrays(lit(bins), shares).alias("shares"),
        )
        .withColumn("previous_day", lag("score_day").over(category_window))
        .withColumn(
            "psi",
            population_stability_index("shares", lag("shares").over(category_window)),
        )
        .drop("shares")
    )


def serving_coverage(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = SERVED_CATEGORIES,
    region: str = REGION,
) -> DataFrame:
    """Count users without a valid score, and the buyers among them, per category and serving day.

    Quality metrics cover only scored users, so they cannot detect an outage. Every snapshot day
    from the first score onward is a serving day, even if it has no scores. ``without_profile``
    counts scored users missing from that day's snapshot.
    """
    served_scores = read_table(spark, data_dir, "served_scores")
    first_day = served_scores.agg(F.min("score_day")).collect()[0][0] or date.max
    snapshots = read_period(spark, data_dir, first_day, date.max, region)
    identified_users = snapshots.where(isnotnull("user_id"))
    profiles = unpivot_labels(
        identified_users, categories, keep=["user_id", "grass_date"]
    ).selectExpr(
        "category",
        "grass_date AS score_day",
        "user_id",
        "true AS listed",
        "label = 1 AS bought",
    )
    scores = filter_valid_scores(served_scores).where(col("category").isin(*categories))
    scores = scores.select(*SCORING_KEYS, "user_id", lit(True).alias("scored"))

    flags = ["listed", "scored", "bought"]
    has_profile, has_score, is_buyer = map(col, flags)
    return (
        profiles.unionByName(scores, allowMissingColumns=True)
        .fillna(False, flags)
        .groupBy("user_id", *SCORING_KEYS)
        .agg(*[F.max(name).alias(name) for name in flags])
        .groupBy(*SCORING_KEYS)
        .agg(
            count_if(has_profile).alias("n_users"),
            count_if(has_profile & ~has_score).alias("unscored"),
            count_if(is_buyer & ~has_score).alias("unscored_buyers"),
            count_if(has_score & ~has_profile).alias("without_profile"),
            try_divide(count_if(has_profile & has_score), count_if(has_profile)).alias(
                "coverage"
            ),
        )
    )
