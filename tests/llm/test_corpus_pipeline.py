"""Tests for the corpus pipeline stages, from raw documents to tokens."""

from collections import Counter

import corpus_pipeline
from buyerlens.sources.workspace import stage
from tests.llm.corpus import make_documents, replace_words, generate_prose
from tests.support import column, query, to_records


def write_labels(spark, labels: list[tuple], data_dir) -> None:
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def collect_ids_by_stage(spark, docs, data_dir) -> dict[str, Counter]:
    ids, input_dtypes = {}, docs.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, data_dir))
        ids[name] = Counter(column(to_records(docs.select("doc_id")), "doc_id"))
    return ids


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # Generate synthetic low-quality documents by corrupting clean texts.
    corrupted = [
        generate_prose(seed, 150).replace(" ", "### ") for seed in range(100, 130)
    ]
    clean = [generate_prose(seed, 150) for seed in range(60)]
    texts = [
        *clean,
        *corrupted,
        clean[0].replace(" ", "  ", 1),
        replace_words(clean[1], {70}),
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(90)]
    write_labels(spark, labels, tmp_path)

    ids = collect_ids_by_stage(spark, make_documents(spark, texts), str(tmp_path))
    assert ids["quality_filter"] == Counter([*range(60), 90, 91])
    assert ids["exact_dedup"] == Counter([*range(60), 91])
    assert ids["near_dedup"] == Counter(range(60))
    assert (
        ids["source_mixing"].total() == 48 and ids["source_mixing"] < ids["near_dedup"]
    )
    assert ids["bpe_encoding"] == ids["source_mixing"]


def test_all_stages_handle_edge_cases_and_empty_input(spark, tmp_path):
    write_labels(spark, [], tmp_path)
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, generate_prose(0, 100_000)),
    ]
    ids = collect_ids_by_stage(spark, make_documents(spark, rows), str(tmp_path))
    assert ids["near_dedup"] == Counter([1, 3, None, 4]) and ids["bpe_encoding"][4] == 1
    assert not any(
        collect_ids_by_stage(spark, make_documents(spark, []), str(tmp_path)).values()
    )


def test_pipeline_filters_deduplicates_and_tokenizes_sample_data(spark, medium_dir):
    rows = to_records(corpus_pipeline.run(spark, medium_dir))
    output_ids = set(column(rows, "doc_id"))
    docs = query(medium_dir, "FROM documents LEFT JOIN labels USING (doc_id)")
    retained_docs = [doc for doc in docs if doc["doc_id"] in output_ids]
    assert len(retained_docs) == len(set(column(retained_docs, "text"))) > len(docs) / 3
    assert column(retained_docs, "quality").count(0) <= 1
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in rows)
