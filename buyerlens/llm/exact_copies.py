"""Sort-based exact deduplication.

Normalized texts are range-partitioned using sampled bounds. Spark's external sort makes equal texts
adjacent, and each text is compared in full with the previous one, so equality never relies on a
hash. The document id is the last part of the range key, so a very large duplicate group spreads
over many ranges; the runs at range boundaries are compared again to merge such groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from buyerlens.llm.batches import text_or_empty
from buyerlens.llm.ranges import KeyRanges, sample_for_range_bounds
from buyerlens.sources.workspace import stage

# Range bounds store only this many leading characters and a hash of the full text, to stay small.
RANGE_KEY_CHARS = 32

# Matches any run of ASCII whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    return regexp_replace(text_or_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are duplicates if their full texts match after ``normalize_whitespace``; null equals empty.
    Exactly one row per group is ``kept``: the one with the smallest id, even if that row is
    repeated. Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    runs = _assign_run_ids(docs.select("doc_id", "text"))
    digests = runs.withColumn("text_sha256", sha2("content", 256)).drop(
        "row", "content"
    )
    return _merge_boundary_runs(digests).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all original columns unchanged."""
    return (
        _merge_boundary_runs(_assign_run_ids(docs).drop("content"))
        .where("kept")
        .select("row.*")
    )


def _assign_run_ids(docs: DataFrame) -> DataFrame:
    """Number the runs of equal content per range; set ``edge_text`` on each boundary run's first row."""
    ranges = KeyRanges(_add_range_key(sample_for_range_bounds(docs)))
    partitioned = ranges.partition(_add_range_key(docs)).select(
        "range",
        "row",
        "row.doc_id",
        normalize_whitespace("row.text").alias("content"),
        struct("key.head", "key.hash").alias("place"),
    )
    ordered_window = Window.partitionBy("range").orderBy(
        "content", asc_nulls_last("doc_id")
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = partitioned.withColumns(
        {
            "opens": ~lag("content").over(ordered_window).eqNullSafe(col("content")),
            "at_edge": col("place").isin(
                F.min("place").over(full_window), F.max("place").over(full_window)
            ),
        }
    )
    return flagged.select(
        "range",
        "row",
        "doc_id",
        "content",
        "opens",
        count_if("opens").over(cumulative_window).alias("run"),
        when(col("opens") & col("at_edge"), col("content")).alias("edge_text"),
    )


def _add_range_key(docs: DataFrame) -> DataFrame:
    normalized = docs.select(
        struct("*").alias("row"), normalize_whitespace("text").alias("content")
    )
    key = struct(
        substring("content", 1, RANGE_KEY_CHARS).alias("head"),
        xxhash64("content").alias("hash"),
        isnull("row.doc_id").alias("unnamed"),
        zeroifnull("row.doc_id").alias("id"),
    )
    return normalized.select("row", key.alias("key"))


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, merging runs of equal text across ranges."""
    run_window = Window.partitionBy("range", "run")
    runs = stage(
        runs.withColumns(
            {
                "run_id": F.min("doc_id").over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
    )
    text_window = Window.partitionBy("edge_text")
    boundary_runs = runs.where(isnotnull("edge_text")).select(
        "range",
        "run",
        F.min("run_id").over(text_window).alias("keep_id"),
        F.sum("run_size").over(text_window).alias("group_size"),
        (F.min("range").over(text_window) == col("range")).alias("leads"),
    )
    # Each range has two boundaries, so the broadcast size is bounded by the number of partitions.
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").withColumns(
        {
            "keep_id": coalesce("keep_id", "run_id"),
            "group_size": coalesce("group_size", "run_size"),
            "kept": col("opens") & coalesce("leads", lit(True)),
        }
    )
