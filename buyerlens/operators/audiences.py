"""Build campaign audiences from the served score log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from buyerlens.functions.values import is_probability, tagged_structs
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.operators.ranking import add_ranks, add_running_totals
from buyerlens.settings import DECISION_THRESHOLD
from buyerlens.sources.workspace import checkpoint

SCORING_KEYS = ["category", "score_day"]

_SKETCH_ACCURACY = 10_000


def filter_valid_scores(served_scores: DataFrame) -> DataFrame:
    return served_scores.where(col("user_id").isNotNull() & is_probability())


def get_latest_scores(served_scores: DataFrame) -> DataFrame:
    """Return the latest valid ``probability`` per category, day and user (the highest on ties)."""
    latest = F.max(struct("scored_at", "probability"))["probability"]
    # This is a sort-based aggregate, which is much faster with the highest-cardinality key first.
    per_user = filter_valid_scores(served_scores).groupBy("user_id", *SCORING_KEYS)
    return per_user.agg(latest.alias("probability"))


def in_audience(score_col: str = "probability") -> Column:
    """Return whether the score exceeds the decision threshold; false for a null score."""
    return coalesce(col(score_col) > DECISION_THRESHOLD, lit(False))


def select_top_audiences(scores: DataFrame, percent: int) -> DataFrame:
    """Select the top ``percent`` of users per category and day, with their ``audience_rank``.

    The audience size is rounded up.
    """
    ranked = add_ranks(scores, SCORING_KEYS, [desc("probability"), "user_id"])
    top = ranked.where((col("rank") - 1) * 100 < col("total_rows") * percent)
    return top.select(
        *SCORING_KEYS, "user_id", col("rank").alias("audience_rank"), "probability"
    )


def compute_audience_cutoffs(scores: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute an approximate ``cutoff`` per category, day and ``top_percent``.

    The audience size at each cutoff is exact.
    """
    scores = checkpoint(scores.select(*SCORING_KEYS, "probability"))
    quantile_levels = [1 - percent / 100 for percent in percents]
    quantiles = percentile_approx("probability", quantile_levels, _SKETCH_ACCURACY)
    cutoffs = broadcast_if_small(
        scores.groupBy(*SCORING_KEYS).agg(quantiles.alias("cutoffs"))
    )
    audiences = {
        percent: {
            "cutoff": F.max(col("cutoffs")[index]),
            "audience_size": count_if(col("probability") >= col("cutoffs")[index]),
        }
        for index, percent in enumerate(percents)
    }
    return (
        scores.join(cutoffs, SCORING_KEYS)
        .groupBy(*SCORING_KEYS)
        .agg(
            count("*").alias("n_users"),
            tagged_structs("top_percent", audiences).alias("tops"),
        )
        .select("*", inline("tops"))
        .select(*SCORING_KEYS, "top_percent", "n_users", "cutoff", "audience_size")
    )


def with_standing(scores: DataFrame) -> DataFrame:
    """Add ``standing``, the fraction of users at or below each score per category and day.

    Only distinct scores are ranked. Heavily tied scores skew the join back to the input;
    adaptive query execution splits the skewed partitions.
    """
    scores = checkpoint(scores)
    join_keys = [*SCORING_KEYS, "probability"]
    score_counts = scores.groupBy(*join_keys).agg(count("*").alias("users"))
    totals = add_running_totals(score_counts, SCORING_KEYS, ["probability"], ["users"])
    percentile_rank = col("running_users") / col("total_users")
    return scores.join(
        totals.select(*join_keys, percentile_rank.alias("standing")), join_keys
    )


def select_best_categories(scores: DataFrame) -> DataFrame:
    """Select the category with the highest percentile rank per day and user.

    Ties are broken by category name in ascending order.
    """
    best = F.min(struct((-col("standing")).alias("lowered"), "category", "probability"))
    return (
        with_standing(scores)
        .groupBy("user_id", "score_day")
        .agg(
            best["category"].alias("category"),
            (-best["lowered"]).alias("standing"),
            best["probability"].alias("probability"),
            count("*").cast("int").alias("n_categories"),
        )
        .select(
            "score_day",
            "user_id",
            "category",
            "standing",
            "probability",
            "n_categories",
        )
    )


def compute_audience_overlaps(scores: DataFrame) -> DataFrame:
    """Compute audience sizes, shared users and Jaccard index per day and pair of scored categories.

    Users are pre-aggregated by their set of audiences, so category pairs are generated once per
    distinct set and no user-level self-join is needed.
    """
    scores = checkpoint(
        scores.select(*SCORING_KEYS, "user_id", in_audience().alias("picked"))
    )
    shared_counts = (
        scores.where("picked")
        .groupBy("user_id", "score_day")
        .agg(sort_array(collect_list("category")).alias("members"))
        .where(size("members") > 1)
        .groupBy("score_day", "members")
        .count()
        .transform(_explode_member_pairs)
        .groupBy(
            "score_day", col("a").alias("category_a"), col("b").alias("category_b")
        )
        .agg(F.sum("count").alias("n_shared"))
    )
    pairs = (
        scores.groupBy(*SCORING_KEYS)
        .agg(count_if("picked").alias("size"))
        .groupBy("score_day")
        .agg(sort_array(collect_list(struct("category", "size"))).alias("members"))
        .transform(_explode_member_pairs)
        .select("score_day", "a.category", "b.category", "a.size", "b.size")
        .toDF("score_day", "category_a", "category_b", "size_a", "size_b")
    )
    n_union = col("size_a") + col("size_b") - col("n_shared")
    overlaps = pairs.join(
        shared_counts, ["score_day", "category_a", "category_b"], "left"
    )
    return overlaps.fillna(0, "n_shared").withColumn(
        "jaccard", try_divide("n_shared", n_union)
    )


def upsert_daily_scores(current: DataFrame, daily_scores: DataFrame) -> DataFrame:
    """Upsert a newer day's scores into ``current``, leaving users absent that day unchanged."""
    keys = ["category", "user_id"]
    updates = daily_scores.select(
        *keys, struct("score_day", "probability").alias("new")
    )
    has_update = col("new").isNotNull()
    merged = current.join(updates, keys, "full").select(
        *keys,
        coalesce("new.score_day", "score_day").alias("score_day"),
        coalesce("new.probability", "probability").alias("probability"),
        when(has_update, col("probability"))
        .otherwise(col("previous_probability"))
        .alias("previous_probability"),
    )
    was_in = in_audience("previous_probability")
    is_in = in_audience()
    movement = (
        when(was_in & is_in, "stayed_in").when(is_in, "entered").when(was_in, "left")
    )
    return merged.withColumn("movement", movement.otherwise("stayed_out"))


def _explode_member_pairs(rows: DataFrame) -> DataFrame:
    """Explode the sorted ``members`` array into all pairs where ``a`` precedes ``b``."""
    remaining = F.slice("members", col("place") + 2, size("members"))
    exploded = rows.select("*", posexplode("members").alias("place", "a"))
    return exploded.select("*", explode(remaining).alias("b"))
