"""Tests for column expressions and job settings."""

import hashlib
import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, floor, struct

from buyerlens import Boosting, Lookback, Sampling, TrainingRun
from buyerlens.functions.draws import md5_bucket, uniform_draw
from buyerlens.functions.labels import parse_label
from buyerlens.functions.logistic import round_margin, softplus
from buyerlens.functions.ratios import pn_ratio, sampling_fraction
from buyerlens.operators.examples import select_category_rows
from buyerlens.sources.tables import create_local_table
from tests.odd_tables import INF, INT_MAX, NAN
from tests.support import assert_binomial


def values(df, expression) -> list:
    return [value for (value,) in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("stored_type", "readings"),
    [
        (
            "string",
            [("0", 0), (" +1\t", 1), ("01", 1), ("-2", -2), ("2147483647", INT_MAX)],
        ),
        (
            "string",
            [
                (text, None)
                for text in (None, "", "1.0", "true", "１", "2147483648", "+")
            ],
        ),
        (
            "double",
            [(0.9, 0), (1.7, 1), (-0.9, 0), (NAN, None), (INF, None), (3e9, None)],
        ),
        ("long", [(1, 1), (2**40, None), (None, None)]),
        ("boolean", [(True, 1), (False, 0), (None, None)]),
        ("date", [(date(2020, 1, 1), None)]),
    ],
)
def test_parse_label_handles_any_column_type(spark, stored_type, readings):
    df = create_local_table(
        spark, [(value,) for value, _ in readings], f"`label_a.b` {stored_type}"
    )
    assert values(df, parse_label(df, "a.b")) == [label for _, label in readings]


def test_keys_and_labels_are_excluded_from_features(spark):
    schema = "user_id string, gender string, visits int, label_a int, label_b int"
    df = create_local_table(spark, [("u", None, None, 1, 0)], schema)
    result_df = select_category_rows(
        df, "a", ["user_id", "gender", "visits", "gender", "label_b"]
    )
    assert result_df.columns == ["user_id", "label", "gender", "visits"]
    assert tuple(result_df.first()) == ("u", 1, "unknown", None)


def test_pn_ratio_and_sampling_fraction_handle_missing_class(spark):
    counts_df = create_local_table(
        spark, [(1, 10), (3, 4), (5, 0), (0, 5), (0, 0)], "p long, n long"
    )
    counts_df = counts_df.toDF("positives", "negatives")
    assert values(counts_df, pn_ratio()) == [0.1, 0.75, INF, 0, 0]
    assert values(counts_df, sampling_fraction(pn_ratio(), 2.0)) == [0.2, 1, 1, 0, 0]


def test_draws_are_uniform_and_independent_across_salts(spark):
    bucket_pair = struct(
        *[floor(4 * uniform_draw(["id"], salt, 42)) for salt in ("one", "other")]
    )
    counts = Counter(values(spark.range(32_000), bucket_pair))
    assert len(counts) == 16
    for count in counts.values():
        assert_binomial(count, 32_000, 1 / 16)


def test_draws_distinguish_null_positions(spark):
    df = create_local_table(
        spark, [(None, 5), (5, None), (5, 5), (None, None)], "a int, b int"
    )
    assert len(set(values(df, uniform_draw(["a", "b"], "test", 42)))) == 4


def test_md5_bucket_matches_hashlib(spark):
    digests = [
        hashlib.md5(f"test|{user_id}".encode()).hexdigest() for user_id in range(-3, 50)
    ]
    expected = [int(digest[:8], 16) % 10_000 for digest in digests]
    assert values(spark.range(-3, 50), md5_bucket("id", "test")) == expected


def test_extreme_margins_do_not_overflow(spark):
    df = create_local_table(spark, [(-1e305,), (0.0,), (1e305,)], "x double")
    assert values(df, softplus(col("x"))) == [0, pytest.approx(math.log(2)), 1e305]
    assert values(df, round_margin(col("x"))) == [-1e305, 0, 1e305]


def test_rounded_margin_is_independent_of_summation_order(spark):
    df = create_local_table(spark, [(0.1 + 0.2 - 0.3,), (0.3 - 0.2 - 0.1,)], "x double")
    assert list(map(repr, values(df, round_margin(col("x"))))) == ["0.0", "0.0"]


def test_lookback_handles_leap_day():
    lookback = Lookback("2020-03-03", length=3, stride=3)
    assert lookback.days == [date(2020, 3, 3), date(2020, 2, 29), date(2020, 2, 26)]
    assert (lookback.first_day, lookback.next_day) == (
        date(2020, 2, 26),
        date(2020, 3, 4),
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Lookback("2020-02-30"),
        lambda: Lookback(length=0),
        lambda: Sampling(np_ratio=NAN),
        lambda: Sampling(np_ratio=0),
        lambda: Sampling(test_share=1),
        lambda: Boosting(max_iter=0),
        lambda: TrainingRun(method="unheard of"),
        lambda: TrainingRun(categories=["a", "b"]).category,
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises(ValueError):
        make()
