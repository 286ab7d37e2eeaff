"""Prepare a training corpus: filter, remove exact and near duplicates, mix, and tokenize.

Each stage takes a session, the previous stage's output, and the data folder. All but the last
return input rows unmodified, preserving their schema. Null text is treated as empty, long text is
never truncated, and empty input produces empty output. See the operators' docstrings for how ties,
duplicate rows and other nulls are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from buyerlens.llm import bpe
from buyerlens.llm.exact_copies import drop_exact_duplicates
from buyerlens.llm.jobs import DEFAULT_MIXTURE_CONFIG
from buyerlens.llm.mixing import mix_sources
from buyerlens.llm.near_copies import drop_near_duplicates
from buyerlens.llm.quality import drop_low_quality, fit_quality_model
from buyerlens.llm.vocabulary import Vocabulary
from buyerlens.operators.layout import ensure_min_partitions
from buyerlens.sources.tables import read_table
from buyerlens.sources.workspace import Scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on ``labels`` and drop low-quality documents; keep all if unlabeled."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(ensure_min_partitions(docs), model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mixture weights, returning each document zero, one or two times."""
    return mix_sources(docs, DEFAULT_MIXTURE_CONFIG).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's metadata, token IDs and count, and a decoded-text hash for validation."""
    vocabulary = Vocabulary.load()
    metadata_cols = ("doc_id", "lang", "source")
    return bpe.encode(
        ensure_min_partitions(docs), vocabulary, metadata_cols, with_decoded=True
    ).select(
        *metadata_cols,
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with Scratch(spark) as pipeline_scratch:
        for _, stage in preprocessing_stages:
            with Scratch(spark) as stage_scratch:
                docs = stage_scratch.keep(stage(spark, docs, sf_dir))
        return pipeline_scratch.keep(final_stage(spark, docs, sf_dir))
