"""Tests for exact deduplication and the range partitioning it uses for sorting."""

from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import spark_partition_id, struct

from buyerlens.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from buyerlens.llm.jobs import exact_copy_report
from buyerlens.llm.ranges import KeyRanges
from buyerlens.llm.statements import EXACT_DUPLICATE_REPORT_SQL
from tests.llm.corpus import index_by_id, make_documents, generate_prose
from tests.support import (
    assert_same_rows,
    column,
    group_rows,
    select_fields,
    query,
    to_records,
)


def test_report_matches_reference_sql(spark, medium_dir):
    expected = query(medium_dir, EXACT_DUPLICATE_REPORT_SQL)
    assert_same_rows(to_records(exact_copy_report(spark, medium_dir)), expected)


def test_normalizes_only_ascii_whitespace_runs(spark):
    long_text = generate_prose(0, 200_000)
    texts = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "a\xa0b",
        "A b",
        None,
        "",
        " ",
        "\n\n",
    ]
    rows = index_by_id(
        mark_exact_duplicates(
            make_documents(spark, [*texts, long_text, long_text + "!", long_text])
        )
    )
    assert [rows[doc_id]["keep_id"] for doc_id in range(13)] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
        8,
        10,
        11,
        10,
    ]
    digest = sha256(b"a b").hexdigest()
    assert rows[2] == dict(
        doc_id=2, keep_id=0, group_size=3, kept=False, text_sha256=digest
    )


def test_merges_duplicate_groups_across_range_partitions(spark):
    texts = [
        "hot text" if doc_id % 3 else f"text {doc_id % 200}" for doc_id in range(3000)
    ]
    sizes = Counter(texts)
    rows = index_by_id(mark_exact_duplicates(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = texts.index(text), sizes[text], texts.index(text) == doc_id
        assert (
            rows[doc_id]["keep_id"],
            rows[doc_id]["group_size"],
            rows[doc_id]["kept"],
        ) == expected


def test_keeps_one_row_per_duplicate_group_and_orders_null_ids_last(spark):
    docs = make_documents(
        spark, [(5, "x"), (5, "x"), (None, "x"), *[(None, "y")] * 2, (-2, "z  ")]
    )
    retained_rows = [
        row for row in to_records(mark_exact_duplicates(docs)) if row["kept"]
    ]
    sizes = {row["doc_id"]: row["group_size"] for row in retained_rows}
    assert len(retained_rows) == 3 and sizes == {5: 3, None: 2, -2: 1}
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(column(to_records(deduped_df), "text")) == ["x", "y", "z  "]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        mark_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )


def test_range_partitions_are_balanced_with_exact_overlap(spark):
    df = spark.range(100).select("id", struct("id").alias("key"))
    for overlap in (1, 30):
        partitioned_df = KeyRanges(df).partition_with_overlap(df, overlap)
        partitions = group_rows(
            to_records(partitioned_df.withColumn("task", spark_partition_id())), "task"
        )
        assert len(partitions) == 8
        for rows in partitions.values():
            owned_ids = [row["id"] for row in rows if row["own"]]
            assert (
                len(owned_ids) in (12, 13)
                and len(group_rows(select_fields(rows, "range"), "range")) == 1
            )
            expected_ids = range(
                max(min(owned_ids) - overlap, 0), min(max(owned_ids) + overlap + 1, 100)
            )
            assert sorted(column(rows, "id")) == list(expected_ids)
