"""Build labeled examples from wide snapshots that have one label column per category."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct, when
from pyspark.sql.types import StringType

from buyerlens.functions.labels import (
    LABEL_PREFIX,
    is_valid_label,
    parse_label,
    parse_labels,
)
from buyerlens.functions.values import fill_missing_text, tagged_structs
from buyerlens.sources.tables import require_columns

# Identifier and label columns, excluded from features because a model would memorize them.
NON_FEATURE_COLUMNS = (
    "user_id",
    "label",
    "category",
    "grass_region",
    "grass_date",
    "loaded_at",
)


def resolve_feature_names(requested: Sequence[str]) -> list[str]:
    """Deduplicate the requested feature names and exclude key and label columns."""
    return [
        name
        for name in dict.fromkeys(requested)
        if name not in NON_FEATURE_COLUMNS and not name.startswith(LABEL_PREFIX)
    ]


def split_features_by_type(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split feature names into text and numeric lists based on the schema of ``df``."""
    feature_names = resolve_feature_names(features)
    require_columns(df.columns, feature_names, "the input")
    text_features = [
        name
        for name in feature_names
        if isinstance(df.schema[name].dataType, StringType)
    ]
    return text_features, [name for name in feature_names if name not in text_features]


def fill_null_text_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace nulls in text features with ``unknown``, leaving all other values unchanged."""
    text_features, _ = split_features_by_type(df, features)
    return df.withColumns({name: fill_missing_text(name) for name in text_features})


def select_category_rows(
    snapshots_df: DataFrame, category: str, features: Sequence[str]
) -> DataFrame:
    """Select (user_id, label, features) for one category, including rows with invalid labels."""
    label = parse_label(snapshots_df, category).alias("label")
    return fill_null_text_features(snapshots_df, features).select(
        "user_id", label, *resolve_feature_names(features)
    )


def unpivot_labels(
    snapshots_df: DataFrame, categories: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one (``keep``, category, label) row per snapshot row and category."""
    labels = {
        name: {"label": label}
        for name, label in parse_labels(snapshots_df, categories).items()
    }
    return snapshots_df.select(*keep, inline(tagged_structs("category", labels)))


def labeled_examples(
    snapshots_df: DataFrame,
    categories: Sequence[str],
    features: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return (category, ``keep``, user_id, label, features) rows labeled 0 or 1, with duplicates."""
    feature_names = resolve_feature_names(features)
    unpivoted_df = unpivot_labels(
        fill_null_text_features(snapshots_df, feature_names),
        categories,
        [*keep, "user_id", *feature_names],
    )
    return unpivoted_df.where(is_valid_label()).select(
        "category", *keep, "user_id", "label", *feature_names
    )


def aggregate_per_class(
    snapshots_df: DataFrame,
    categories: Sequence[str],
    field_name: str,
    agg_fn: Callable[[Column], Column],
) -> Column:
    """Build an array of (category, label, ``field_name``), one aggregate per category and class.

    ``agg_fn`` receives a predicate that matches rows of the class. Aggregating profiles with this
    array shuffles each profile once, regardless of the number of categories.
    """
    return array(
        *[
            struct(
                lit(category).alias("category"),
                lit(value).alias("label"),
                agg_fn(label == value).alias(field_name),
            )
            for category, label in parse_labels(snapshots_df, categories).items()
            for value in (0, 1)
        ]
    )


def get_examples_with_last_seen(
    snapshots_df: DataFrame,
    categories: Sequence[str],
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return distinct (``by``, category, user_id, label, features) rows with a ``last_seen`` date."""
    feature_names = resolve_feature_names(features)
    last_seen_by_class = aggregate_per_class(
        snapshots_df,
        categories,
        "last_seen",
        lambda in_class: F.max(when(in_class, col("grass_date"))),
    )
    return (
        fill_null_text_features(snapshots_df, feature_names)
        .groupBy(*by, "user_id", *feature_names)
        .agg(last_seen_by_class.alias("sightings"))
        .select("*", inline("sightings"))
        .where(col("last_seen").isNotNull())
        .select(*by, "category", "user_id", "label", *feature_names, "last_seen")
    )


def get_distinct_examples(
    snapshots_df: DataFrame,
    categories: Sequence[str],
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return distinct (``by``, category, user_id, label, features) rows labeled 0 or 1.

    The date is not part of the deduplication key, so an unchanged profile counts once per label.
    """
    return get_examples_with_last_seen(snapshots_df, categories, features, by).drop(
        "last_seen"
    )


def get_latest_examples(
    snapshots_df: DataFrame, categories: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the latest example per non-null user and category, with a ``had_both_labels`` flag.

    Ties are broken deterministically by latest load time, then by greatest label and features.
    """
    feature_names = resolve_feature_names(features)
    aggs_by_category = {}
    for category, label in parse_labels(snapshots_df, categories).items():
        example = struct(
            "grass_date", "loaded_at", label.alias("label"), *feature_names
        )
        aggs_by_category[category] = {
            "newest": F.max(when(label.isin(0, 1), example)),
            "had_both_labels": bool_or(label == 0) & bool_or(label == 1),
        }
    return (
        fill_null_text_features(
            snapshots_df.where(col("user_id").isNotNull()), feature_names
        )
        .groupBy("user_id")
        .agg(tagged_structs("category", aggs_by_category).alias("categories"))
        .select("user_id", inline("categories"))
        .where(col("newest").isNotNull())
        .select("category", "user_id", "newest.*", "had_both_labels")
        .drop("loaded_at")
    )


def aggregate_daily_labels(
    snapshots_df: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Return one ``label`` per category, day and non-null user: 1 if any valid label is 1."""
    known_users_df = snapshots_df.where(col("user_id").isNotNull())
    examples_df = labeled_examples(
        known_users_df, categories, features=[], keep=["grass_date"]
    )
    return examples_df.groupBy("category", "grass_date", "user_id").agg(
        F.max("label").alias("label")
    )
