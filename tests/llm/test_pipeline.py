"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import length, raise_error

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    prose,
    table,
)

STAGES = dict(corpus_pipeline.STAGES)
EXPECTED_EDGE_CASE_COUNTS = {
    "quality_rules": 13,
    "simhash_near_dedup": 14,
    "substring_dedup": 21,
    "pii": 21,
}


@pytest.fixture
def corpus_dir(spark, tmp_path):
    labels_df = table(
        spark, ((doc_id, 1) for doc_id in range(12)), "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_COUNTS)
def test_stage_preserves_columns_of_edge_case_documents(spark, corpus_dir, name):
    docs_df = create_documents_df(spark, edge_case_documents()).withColumn(
        "n_chars", length("text").cast("long")
    )

    result_df = STAGES[name](spark, docs_df, corpus_dir)

    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert len(rows) == EXPECTED_EDGE_CASE_COUNTS[name]
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert all(row.text is None for row in rows if row.doc_id == 1)


def test_pipeline_applies_all_stages(spark, corpus_dir, library):
    clean_docs = {doc_id: prose(doc_id, 400) for doc_id in range(20)}
    unique_text = prose(50, 200)
    duplicate_passage = " ".join(clean_docs[3].split()[100:160])
    # The email address is synthetic.
    dirty_docs = {
        30: prose(30, 400).replace(" ", "$$$ "),
        31: "too short",
        32: clean_docs[5].replace("\n", " "),
        33: f"{unique_text}\n{duplicate_passage}",
        34: f"{prose(51, 200)} ann@example.org",
    }
    create_documents_df(spark, (clean_docs | dirty_docs).items()).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )

    sequences = corpus_pipeline.run(spark, corpus_dir).orderBy("sequence_id").collect()

    tokens_by_doc = {}
    for row in sequences:
        token_ids = np.frombuffer(row.token_ids, "<u4").tolist()
        for segment in row.boundaries:
            tokens_by_doc.setdefault(segment.doc_id, []).extend(
                token_ids[segment.offset :][: segment.length]
            )
    expected_docs = clean_docs | {33: unique_text, 34: f"{prose(51, 200)} [EMAIL]"}
    assert tokens_by_doc == {
        doc_id: [*library.encode(text).ids, 2] for doc_id, text in expected_docs.items()
    }


def test_failed_run_resumes_unless_input_changed(
    spark, corpus_dir, output_dir, monkeypatch
):
    docs_df = create_documents_df(spark, [(1, "one"), (2, "two")])
    calls = []
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")

    def run_first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id = 2")

    def fail_once(spark, docs, sf_dir):
        calls.append("second")
        return docs.withColumn("text", raise_error("lost")) if len(calls) == 2 else docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", run_first_stage), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    corpus_pipeline.main(["--data", corpus_dir, "--output-dir", output_dir])
    result_df = corpus_pipeline.run(spark, corpus_dir, output_dir)

    assert calls == ["first", "second", "second"]
    stored_df = spark.read.parquet(f"{output_dir}/corpus_pipeline/second")
    assert (
        result_df.collect()
        == stored_df.collect()
        == docs_df.filter("doc_id = 2").collect()
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet", mode="append")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, corpus_dir, output_dir)


def test_empty_corpus_passes_through_all_stages(spark, corpus_dir):
    create_documents_df(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")

    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
