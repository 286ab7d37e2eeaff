"""Assign identifiers to duplicate rows, including in heavily skewed tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from buyerlens.functions.values import quoted
from buyerlens.operators.layout import get_task_slots
from buyerlens.sources.workspace import checkpoint

COPIES_PER_CHUNK = 1 << 16

# Maximum size, in 64-bit words, of the bitmap used to flag possible duplicates.
BITMAP_WORDS = 1 << 20


def ensure_copy_number(rows: DataFrame) -> DataFrame:
    """Add a ``copy_no`` column to make rows unique, unless it already exists."""
    return rows if "copy_no" in rows.columns else number_copies(rows)


def locate_copies(scan: DataFrame) -> DataFrame:
    """Add ``copy_no`` to a Parquet scan by hashing file name and row index, avoiding a shuffle.

    The value is deterministic across runs and task attempts. The scan may be filtered, but not
    joined or unioned, since that could duplicate a source row.
    """
    try:
        metadata = scan.metadataColumn("_metadata")
        return scan.withColumn(
            "copy_no", xxhash64(metadata["file_name"], metadata["row_index"])
        )
    except AnalysisException:
        # Other sources don't expose file name and row index metadata.
        return number_copies(scan)


def number_copies(rows: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Add ``copy_no``, a 1-based sequence number within each group of identical rows.

    Duplicates are aggregated into counts before the shuffle and exploded after it. To handle skew,
    rows with more than ``chunk`` copies are first split into chunks and spread across all cores.
    """
    counts_df = rows.groupBy(*map(quoted, rows.columns)).agg(
        count("*").alias("_copies")
    )
    n_copies = col("_copies")
    chunk_start = col("_first")
    unskewed_df = counts_df.where(n_copies <= chunk).withColumn(
        "_first", lit(1).cast("long")
    )
    skewed_df = (
        counts_df.where(n_copies > chunk)
        .withColumn("_first", explode(sequence(lit(1), n_copies, lit(chunk))))
        .repartition(get_task_slots(rows.sparkSession))
    )
    copy_nos = sequence(chunk_start, least(chunk_start + (chunk - 1), n_copies))
    chunks_df = unskewed_df.unionByName(skewed_df)
    return chunks_df.withColumn("copy_no", explode(copy_nos)).drop("_copies", "_first")


def number_rare_duplicates(scan: DataFrame, n_words: int = BITMAP_WORDS) -> DataFrame:
    """Like ``number_copies``, but optimized for wide stored tables with few duplicates.

    Only row hashes are shuffled to detect duplicates, and repeated hashes are flagged in a bounded
    bitmap. Unflagged rows are unique; flagged rows are compared on all columns.
    """
    columns = list(map(quoted, scan.columns))
    hashed_df = scan.withColumn("_hash", xxhash64(*columns))
    word = pmod(shiftright("_hash", 6), n_words)
    bit = expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes_df = hashed_df.groupBy("_hash").count().where(col("count") > 1)
    bitmap_df = checkpoint(
        duplicate_hashes_df.groupBy(word.alias("_word")).agg(
            bit_or(bit).alias("_marks")
        )
    )
    joined_df = hashed_df.withColumn("_word", word).join(
        broadcast(bitmap_df), "_word", "left"
    )
    is_unique = zeroifnull("_marks").bitwiseAND(bit) == 0
    unique_df = joined_df.where(is_unique).select(
        *columns, lit(1).cast("long").alias("copy_no")
    )
    return unique_df.unionByName(
        number_copies(joined_df.where(~is_unique).select(*columns))
    )
