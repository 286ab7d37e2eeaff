"""Jobs that run each operator on its full table with production settings and compact output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from buyerlens.llm import bpe
from buyerlens.llm.chats import format_chats
from buyerlens.llm.exact_copies import mark_exact_duplicates
from buyerlens.llm.mixing import MixtureConfig, mix_sources, word_count
from buyerlens.llm.near_copies import cluster_near_duplicates
from buyerlens.llm.page_differencing import extract_main_text
from buyerlens.llm.personal_data import BASE_KINDS, find_pii_spans
from buyerlens.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from buyerlens.llm.repeated_passages import remove_repeated_passages
from buyerlens.llm.vocabulary import Vocabulary
from buyerlens.operators.layout import ensure_min_partitions
from buyerlens.sources.tables import read_table
from buyerlens.sources.workspace import stage

# The training mixture. Sources that are not listed are web crawls.
DEFAULT_MIXTURE_CONFIG = MixtureConfig(
    domains={f"src{number}": "books" for number in range(10, 15)}
    | {f"src{number}": "news" for number in range(15, 20)},
    weights={
        "domain": {"web": 0.5, "books": 0.3, "news": 0.2},
        "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
    },
    corpus_share=0.8,
    max_epochs=2,
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def source_mixture(
    spark: SparkSession, data_dir: str, config: MixtureConfig = DEFAULT_MIXTURE_CONFIG
) -> DataFrame:
    """Build the training data manifest, with one row per sampled document and epoch."""
    docs = read_documents(spark, data_dir)
    token_counts = stage(
        docs.select("doc_id", "lang", "source", word_count().alias("n_tokens"))
    )
    mixture = mix_sources(token_counts, config, col("n_tokens"))
    return mixture.select(
        "row.doc_id", "epoch", "domain", "row.lang", "row.source", "row.n_tokens"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier passages, with a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    vocabulary = Vocabulary.load(tokenizer)
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.encode(docs, vocabulary, with_decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction, and whether it was held out from training."""
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality_model(read_table(spark, data_dir, "documents"), labels)
    scored = read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("class_id").eqNullSafe(col("doc_id")))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every maximal conversation as training text with its loss spans."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans in each document, with counts and a digest for those in ``BASE_KINDS``."""
    pii_spans = read_documents(spark, data_dir).select(
        "doc_id", find_pii_spans().alias("found")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return pii_spans.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether the document is kept."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with at least one partition per core, even from a single small file."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))
