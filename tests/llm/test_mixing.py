"""Tests for hierarchical token budget allocation and prefix sampling in source mixing."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from buyerlens.llm.jobs import source_mixture
from buyerlens.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from tests.llm.corpus import make_documents
from tests.support import column, group_rows, to_records

# Available tokens per (language, source). "library" maps to the "books" domain, all others to "web".
SUPPLY = {
    ("en", "blog"): 100,
    ("en", "forum"): 5000,
    ("de", "blog"): 600,
    ("en", "library"): 9000,
}
BOOKS_MAPPING = {"library": "books"}


@pytest.fixture
def sized(spark):
    strata = [
        stratum for stratum, n_tokens in SUPPLY.items() for _ in range(n_tokens // 10)
    ]
    rows = [(doc_id, *stratum, 10) for doc_id, stratum in enumerate(strata)]
    return spark.createDataFrame(
        rows, "doc_id long, lang string, source string, size long"
    )


def get_budgets(docs, **config_kwargs) -> list[int]:
    plan = to_records(
        plan_mixture(docs, MixtureConfig(BOOKS_MAPPING, **config_kwargs), col("size"))
    )
    return [
        group_rows(plan, "lang", "source")[stratum][0]["budget"] for stratum in SUPPLY
    ]


def get_doc_epochs(docs, **config_kwargs) -> set[tuple[int, int]]:
    mixed_df = mix_sources(
        docs, MixtureConfig(BOOKS_MAPPING, **config_kwargs), col("size")
    )
    return set(map(tuple, mixed_df.select("row.doc_id", "epoch").collect()))


def test_reallocates_shortfall_to_siblings_before_ancestors(sized):
    assert get_budgets(sized, total_tokens=2000, max_epochs=1) == [100, 400, 500, 1000]
    assert get_budgets(sized, total_tokens=4000, max_epochs=1) == [100, 1300, 600, 2000]
    assert get_budgets(sized, total_tokens=14_000, max_epochs=1) == [
        100,
        5000,
        600,
        8300,
    ]


def test_budgets_follow_weights_and_are_capped_by_max_epochs(sized):
    weights = {"domain": {"web": 3}, "lang": {"de": 0}, "source": {"forum": 4}}
    assert get_budgets(sized, total_tokens=1000, weights=weights) == [150, 600, 0, 250]
    assert get_budgets(sized, corpus_share=9, weights=weights) == [
        200,
        10_000,
        0,
        18_000,
    ]


def test_samples_seeded_order_prefix_closest_to_stratum_budget(spark):
    rng = random.Random(0)
    rows = [(doc_id, "en", "blog", rng.randint(0, 400)) for doc_id in range(1000)]
    docs = spark.createDataFrame(
        rows, "doc_id long, lang string, source string, size long"
    )
    sort_key = shiftrightunsigned(xxhash64(lit(7), lit(1), "doc_id"), 1)
    expected = {(doc_id, 0) for doc_id in range(1000)}
    cumulative_tokens = 0
    for row in docs.orderBy(sort_key).collect():
        if cumulative_tokens + row.size / 2 > 55_555:
            break
        expected.add((row.doc_id, 1))
        cumulative_tokens += row.size
    assert (
        get_doc_epochs(docs, total_tokens=sum(row[3] for row in rows) + 55_555, seed=7)
        == expected
    )


def test_sampling_depends_on_seed_but_not_partitioning(sized):
    sample = get_doc_epochs(sized, total_tokens=2000)
    assert len(sample) == 200
    assert sample == get_doc_epochs(sized.repartition(5), total_tokens=2000)
    assert sample != get_doc_epochs(sized, total_tokens=2000, seed=1)


def test_preserves_schema_and_edge_case_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, None),
        (3, ""),
        (4, "word " * 300_000),
    ]
    docs = make_documents(spark, rows)
    mixed_df = mix_sources(docs, MixtureConfig(corpus_share=2)).select("row.*")
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(column(to_records(mixed_df), "doc_id")) == {
        1: 4,
        None: 2,
        2: 2,
        3: 2,
        4: 2,
    }


def test_empty_or_zero_token_input_returns_no_rows(spark):
    assert mix_sources(make_documents(spark, []), MixtureConfig()).count() == 0
    assert (
        mix_sources(
            make_documents(spark, ["", None]), MixtureConfig(total_tokens=5)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "wrong", [dict(weights={"lang": {"en": -1}}), dict(weights={"site": {}})]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixtureConfig(**wrong)


def test_mixture_matches_target_weights_on_sample_data(spark, large_dir):
    rows = to_records(source_mixture(spark, large_dir))
    total_tokens = sum(column(rows, "n_tokens"))
    targets = {
        "domain": dict(web=0.5, books=0.3, news=0.2),
        "lang": dict(en=0.4, de=0.2, fr=0.2, es=0.2),
    }
    for level, target in targets.items():
        groups = group_rows(rows, level).items()
        shares = {
            name: sum(column(group, "n_tokens")) / total_tokens
            for name, group in groups
        }
        assert shares == pytest.approx(target, abs=0.01)
