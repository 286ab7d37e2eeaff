"""Maintain the latest profile per region and user from snapshots that may arrive out of order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter

from buyerlens.operators.examples import fill_null_text_features
from buyerlens.settings import TEXT_FEATURES
from buyerlens.sources.snapshots import read_snapshots
from buyerlens.sources.workspace import resolve_output_folder
from buyerlens.streaming.landing import create_batch_writer
from buyerlens.streaming.replay import replay, snapshot_feed
from buyerlens.streaming.state import KeyedState

PROFILE_FEATURES = (*TEXT_FEATURES, "tenure_months", "visits_30d")


def stream_latest_profiles(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = PROFILE_FEATURES,
    output: str | None = None,
) -> DataFrame:
    """Replay the snapshots as a stream and return the latest profile for each user."""
    feed = snapshot_feed(read_snapshots(spark, data_dir), [], ["user_id", *features])
    output = resolve_output_folder(spark, output, "profiles")
    replay(partial(profile_writer, features=features), output, feed)
    return read_profiles(feed.table, output, features)


def profile_writer(
    snapshots: DataFrame, output: str, features: Sequence[str] = PROFILE_FEATURES
) -> DataStreamWriter:
    """Upsert the latest row for each non-null user id, by snapshot date and then load time.

    Remaining ties are broken by the greatest feature values. A max aggregation is insensitive to
    ordering and duplicates, and lets Spark pre-aggregate the guest account's rows before a shuffle.
    """
    candidates = _select_profile_candidates(snapshots, features)
    return create_batch_writer(
        candidates, _profile_table(candidates, output).add, output
    )


def read_profiles(
    snapshots: DataFrame, output: str, features: Sequence[str] = PROFILE_FEATURES
) -> DataFrame:
    """Read the stored profiles. ``snapshots`` is used only for its schema."""
    table = _profile_table(_select_profile_candidates(snapshots, features), output)
    return table.read().select("grass_region", "user_id", "profile.*")


def _select_profile_candidates(
    snapshots: DataFrame, features: Sequence[str]
) -> DataFrame:
    valid_df = fill_null_text_features(snapshots.where(isnotnull("user_id")), features)
    profile = struct("grass_date", "loaded_at", *features)
    return valid_df.select("user_id", "grass_region", profile.alias("profile"))


def _profile_table(candidates: DataFrame, output: str) -> KeyedState:
    return KeyedState(
        candidates, f"{output}/profiles", "grass_region", profile=F.max("profile")
    )
