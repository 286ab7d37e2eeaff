"""Measure feature drift against a baseline with the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    when,
)

from buyerlens.operators.features import value_counts
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.operators.ranking import compute_exact_quantiles
from buyerlens.settings import Lookback
from buyerlens.sources.workspace import checkpoint

NUMERIC_BINS = 10
MIN_SHARE = 0.0001

_FEATURE_KEYS = ["grass_region", "feature"]
_PERIOD_KEYS = [*_FEATURE_KEYS, "grass_date"]


def population_stability_index(
    shares: Column | str, base_shares: Column | str
) -> Column:
    """Compute the PSI of two bin-to-share maps, flooring rare and missing bins at ``MIN_SHARE``."""

    def compute_term(_bin: Column, share: Column, base_share: Column) -> Column:
        actual = greatest(share, lit(MIN_SHARE))
        expected = greatest(base_share, lit(MIN_SHARE))
        return (actual - expected) * log(actual / expected)

    terms = map_values(map_zip_with(shares, base_shares, compute_term))
    return aggregate(sort_array(terms), lit(0.0), lambda acc, x: acc + x)


def compute_feature_psi(
    snapshots_df: DataFrame, baseline: Lookback, features: Sequence[str]
) -> DataFrame:
    """Compute ``psi`` per region, feature and day after the contiguous ``baseline`` window.

    Text features are binned by exact value. Numeric features use the baseline's exact deciles, plus
    a bin for missing values. The snapshots are scanned once and aggregated into value counts.
    """
    day = col("grass_date")
    # Collapse the baseline days into a single period, keyed by the last baseline day.
    periods_df = snapshots_df.where(day >= baseline.first_day).withColumn(
        "grass_date", greatest(day, lit(baseline.starting_day))
    )
    is_baseline = day == baseline.starting_day
    counts_df = checkpoint(
        value_counts(periods_df, features, by=["grass_region", "grass_date"])
    )
    edges_df = compute_exact_quantiles(
        counts_df.where(is_baseline & isnotnull("value")), _FEATURE_KEYS, NUMERIC_BINS
    )

    base_shares = first(when(is_baseline, col("shares")), ignorenulls=True)
    psi = population_stability_index("shares", "base_shares")
    return (
        _build_histograms(counts_df, edges_df)
        .withColumn("base_shares", base_shares.over(Window.partitionBy(*_FEATURE_KEYS)))
        .where(~is_baseline & isnotnull("base_shares"))
        .select("grass_region", "grass_date", "feature", "n_rows", psi.alias("psi"))
    )


def _build_histograms(counts_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and a ``shares`` map of the bins above ``MIN_SHARE`` for each period.

    Rarer bins are equivalent to missing bins in the PSI, so each map has fewer than 10,000 entries.
    """
    totals_df = counts_df.groupBy(*_PERIOD_KEYS).agg(F.sum("n_rows").alias("total"))
    bin_index = sum(
        when(get("edges", index) < col("value"), 1).otherwise(0)
        for index in range(NUMERIC_BINS - 1)
    )
    numeric_bin = when(isnull("value"), "missing").otherwise(bin_index.cast("string"))
    map_entry = when(col("share") > MIN_SHARE, struct("bin", "share"))
    return (
        counts_df.join(
            broadcast_if_small(totals_df.join(edges_df, _FEATURE_KEYS, "left")),
            _PERIOD_KEYS,
        )
        .groupBy(*_PERIOD_KEYS, "total", coalesce("text", numeric_bin).alias("bin"))
        .agg((F.sum("n_rows") / col("total")).alias("share"))
        .groupBy(*_PERIOD_KEYS, col("total").alias("n_rows"))
        .agg(map_from_entries(collect_list(map_entry)).alias("shares"))
    )
