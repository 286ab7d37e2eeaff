"""Tests that sketch-based jobs stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit

from buyerlens.plans.audiences.campaigns import approx_audience_cutoffs
from buyerlens.plans.balance.history import (
    approx_window_reach,
    reach_from_summaries,
    summarize_days,
)
from buyerlens.plans.features.profiles import feature_bin_edges
from buyerlens.settings import NUMERIC_FEATURES
from tests.odd_tables import october
from tests.support import column, get_file_mtimes, group_rows, query, to_records

VALID_SCORES_SQL = """
    FROM served_scores
    WHERE user_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    QUALIFY row_number() OVER (
        PARTITION BY category, score_day, user_id ORDER BY scored_at DESC, probability DESC
    ) = 1
"""
EXACT_REACH_SQL = """
    SELECT d.grass_region, d.grass_date AS starting_day, count(*) AS n_rows,
        count(DISTINCT user_id) AS n_users,
        count(DISTINCT user_id) FILTER (label_category1 = 1) AS category1,
        count(DISTINCT user_id) FILTER (label_category2 = 1) AS category2
    FROM (SELECT DISTINCT grass_region, grass_date FROM profile_snapshots) AS d
    JOIN profile_snapshots AS s ON s.grass_region = d.grass_region
        AND s.grass_date BETWEEN d.grass_date - 9 AND d.grass_date
    GROUP BY ALL
"""
SNAPSHOT_WINDOW_SQL = """
    FROM profile_snapshots
    WHERE grass_region = 'TW' AND grass_date BETWEEN '2020-10-22' AND '2020-10-31'
"""


def test_cutoffs_match_target_audience_sizes(spark, any_dir):
    scores = group_rows(query(any_dir, VALID_SCORES_SQL), "category", "score_day")
    cutoffs = group_rows(
        to_records(approx_audience_cutoffs(spark, any_dir)), "category", "score_day"
    )
    assert set(cutoffs) == set(scores)
    for key, rows in cutoffs.items():
        probs = np.array(column(scores[key], "probability"))
        rows.sort(key=lambda row: row["top_percent"])
        assert column(rows, "top_percent") == [1, 5, 10, 20]
        assert column(rows, "cutoff") == sorted(column(rows, "cutoff"), reverse=True)
        for row in rows:
            cutoff = row["cutoff"]
            target_fraction = row["top_percent"] / 100
            assert cutoff in probs
            assert (row["n_users"], row["audience_size"]) == (
                len(probs),
                (probs >= cutoff).sum(),
            )
            assert (
                (probs > cutoff).mean() - 0.001
                <= target_fraction
                <= (probs >= cutoff).mean() + 0.001
            )


def test_bin_edges_produce_equal_frequency_bins(spark, any_dir):
    window = query(any_dir, SNAPSHOT_WINDOW_SQL)
    edges = group_rows(to_records(feature_bin_edges(spark, any_dir)), "feature")
    for feature in NUMERIC_FEATURES:
        values = np.array(column(window, feature), float)
        values = values[np.isfinite(values)]
        rows = sorted(edges[feature], key=lambda row: row["edge_no"])
        assert column(rows, "edge_no") == (list(range(1, 32)) if len(values) else [])
        assert column(rows, "edge") == sorted(column(rows, "edge"))
        for row in rows:
            edge, quantile = row["edge"], row["edge_no"] / 32
            assert edge in values
            assert (row["n_values"], row["n_missing"]) == (
                len(values),
                len(window) - len(values),
            )
            assert (
                (values < edge).mean() - 0.002
                <= quantile
                <= (values <= edge).mean() + 0.002
            )


def test_approx_reach_is_close_to_exact_counts(spark, any_dir):
    keys = "grass_region", "starting_day"
    exact = group_rows(query(any_dir, EXACT_REACH_SQL), *keys)
    estimated = group_rows(to_records(approx_window_reach(spark, any_dir)), *keys)
    assert set(estimated) == set(exact)
    for key, (expected,) in exact.items():
        assert sorted(column(estimated[key], "category")) == ["category1", "category2"]
        for row in estimated[key]:
            assert row["n_rows"] == expected["n_rows"]
            assert row["n_users"] == pytest.approx(expected["n_users"], rel=0.05)
            assert row["n_buyers"] == pytest.approx(expected[row["category"]], rel=0.05)


def test_incremental_reach_reuses_stored_summaries(spark, odd_dir, tmp_path):
    initial_rows = approx_window_reach(spark, odd_dir, output=str(tmp_path)).collect()
    mtimes_before = get_file_mtimes(tmp_path / "grass_date=2020-10-29")
    incremental_df = approx_window_reach(
        spark, odd_dir, since=october(31), output=str(tmp_path)
    )
    assert sorted(incremental_df.collect()) == sorted(initial_rows)
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "grass_date=2020-10-29") == mtimes_before
    )


def test_saturated_sketches_have_bounded_size_and_ignore_duplicates(spark):
    snapshots_df = spark.range(300_000).select(
        lit("TW").alias("grass_region"),
        date_add(lit(october(1)), (col("id") % 3).cast("int")).alias("grass_date"),
        (col("id") % 200_000).alias("user_id"),
        (col("id") % 2).alias("label_a"),
    )
    summaries_df = summarize_days(snapshots_df, ["a"])
    assert summaries_df.agg(F.max(length("users"))).first()[0] < 140_000

    dup_summaries_df = summarize_days(
        snapshots_df.unionAll(snapshots_df).repartition(5), ["a"]
    )
    reach_df, dup_reach_df = (
        reach_from_summaries(df, ["a"], 10) for df in (summaries_df, dup_summaries_df)
    )
    assert sorted(reach_df.drop("n_rows").collect()) == sorted(
        dup_reach_df.drop("n_rows").collect()
    )
    latest_row = max(dup_reach_df.collect())
    assert latest_row.n_rows == 600_000
    assert (latest_row.n_users, latest_row.n_buyers) == pytest.approx(
        (200_000, 100_000), rel=0.05
    )
