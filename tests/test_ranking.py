"""Tests for running totals, ranks and duplicate numbering on skewed data."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from buyerlens.operators.copies import (
    BITMAP_WORDS,
    locate_copies,
    number_copies,
    number_rare_duplicates,
)
from buyerlens.operators.ranking import (
    compute_exact_quantiles,
    add_ranks,
    add_running_totals,
)
from buyerlens.sources.tables import create_local_table
from tests.odd_tables import NAN
from tests.support import assert_same_rows, column, group_rows, plan_of, to_records

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    group_keys = [*["hot"] * 20, None, "", "small"]
    rows = [
        (rng.choice(group_keys), n / 7, rng.choice([1, 1, 2, 900]))
        for n in range(-500, 2500)
    ]
    rng.shuffle(rows)
    return create_local_table(
        spark, [*rows, ("single", 0.0, 1)], "g string, value double, n_rows long"
    )


def test_running_totals_match_cumulative_sum(skewed):
    rows = to_records(add_running_totals(skewed, ["g"], [desc("value")], ["n_rows"]))
    assert len(rows) == skewed.count()
    for group in group_rows(rows, "g").values():
        group.sort(key=lambda row: -row["value"])
        expected = list(accumulate(column(group, "n_rows")))
        assert column(group, "running_n_rows") == expected
        assert set(column(group, "total_n_rows")) == {expected[-1]}


def test_hot_key_is_spread_across_partitions(skewed):
    totals_df = add_running_totals(skewed, ["g"], ["value"], ["n_rows"])
    partition_sizes = Counter(
        totals_df.select(spark_partition_id(), col("running_n_rows") > 0).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


@pytest.mark.parametrize("keys", [["g"], []])
def test_ranks_have_no_gaps_or_duplicates(skewed, keys):
    rows = to_records(
        add_ranks(skewed.where("g is distinct from 'single'"), keys, ["value"])
    )
    assert len(rows) == 3000
    for group in group_rows(rows, *keys).values() if keys else [rows]:
        group.sort(key=lambda row: row["value"])
        assert column(group, "rank") == list(range(1, len(group) + 1))
        assert set(column(group, "total_rows")) == {len(group)}


def test_exact_quantiles_match_nearest_rank_method(skewed):
    quantiles = dict(compute_exact_quantiles(skewed, ["g"], 10).collect())
    for key, group in group_rows(to_records(skewed), "g").items():
        sorted_values = sorted(
            row["value"] for row in group for _ in range(row["n_rows"])
        )
        assert quantiles[key] == [
            sorted_values[math.ceil(k * len(sorted_values) / 10) - 1]
            for k in range(1, 10)
        ]


def test_large_duplicate_groups_are_numbered_across_partitions(spark):
    df = create_local_table(
        spark, [(NAN,)] * 1000 + [(None,)] * 50 + [(1.0,)], "`a.b` double"
    )
    numbered_df = number_copies(df, chunk=50).withColumn("task", spark_partition_id())
    rows_by_value = group_rows(
        [row | {"text": str(row["a.b"])} for row in to_records(numbered_df)], "text"
    )
    for text, count in {"nan": 1000, "None": 50, "1.0": 1}.items():
        assert sorted(column(rows_by_value[text], "copy_no")) == list(
            range(1, count + 1)
        )
    assert len(set(column(rows_by_value["nan"], "task"))) >= min(
        4, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("file_format", ["parquet", "json", None])
def test_duplicates_get_unique_ids_for_any_source(spark, tmp_path, file_format):
    df = spark.range(0, 300, numPartitions=3).select((col("id") % 2).alias("label"))
    if file_format:
        df.write.save(f"{tmp_path}/rows", file_format)
        df = spark.read.load(f"{tmp_path}/rows", file_format).where("label >= 0")
    numbered_df = locate_copies(df)
    assert numbered_df.columns == ["label", "copy_no"]
    assert numbered_df.distinct().count() == 300
    assert ("Exchange" in plan_of(numbered_df)) == (file_format != "parquet")


@pytest.mark.parametrize("n_words", [1, BITMAP_WORDS])
def test_duplicate_numbering_handles_hash_and_bitmap_collisions(spark, n_words):
    duplicate_rows = (
        [(NAN, 1.0)] * 3 + [(None, None)] * 2 + [(float(n), 0.0) for n in range(40)] * 2
    )
    unique_rows = [(None, 5.0), (5.0, None), *[(float(n), 1.0) for n in range(200)]]
    df = create_local_table(
        spark, duplicate_rows + unique_rows, "`a.b` double, c double"
    )
    assert_same_rows(
        to_records(number_rare_duplicates(df, n_words)), to_records(number_copies(df))
    )
