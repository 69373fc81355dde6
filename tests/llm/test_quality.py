"""Tests for text quality metrics and the likelihood ratio against trusted text."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from streamgauge.llm.quality import score_quality, select_trusted_documents
from tests.llm import plain
from tests.llm.samples import (
    create_documents_df,
    to_comparable_rows,
    edge_case_documents,
    prose,
    table,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_edge_case_metrics_match_reference_without_trusted_text(spark):
    repeated_lines = "a | b\n \na | b\n \na | b\r\n<#>"
    rows = [
        *edge_case_documents(),
        (20, repeated_lines),
        (21, "x x x"),
        (22, "x x x x"),
    ]

    actual = score_quality(
        create_documents_df(spark, rows), create_documents_df(spark, [])
    ).collect()

    assert to_comparable_rows(
        (row.doc_id, row.text) for row in actual
    ) == to_comparable_rows(rows)
    for row in actual:
        assert tuple(
            row[name] for name in METRIC_COLUMNS
        ) == plain.compute_text_metrics(row.text)
        assert (row.log_ratio, row.kept) == (0, not row.base_failed)


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(num_distinct, num_repeated=0):
        return " ".join([*map(str, range(num_distinct)), *["x"] * num_repeated])

    docs_df = create_documents_df(
        spark,
        enumerate([make_text(49), make_text(50), make_text(30, 30), make_text(30, 31)]),
    )

    actual = score_quality(docs_df, docs_df).orderBy("doc_id").collect()

    assert [row.base_failed for row in actual] == [True, False, False, True]
    assert [row.kept for row in actual] == [False, True, True, False]


def test_log_ratio_uses_smoothed_ngram_counts(spark):
    texts = ["the cat sat.", "the dog sat.", "buy $$$ now $$$", "the end"]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    trusted_counts = Counter(
        ngram for text in texts[:2] for ngram in extract_ngrams(text)
    )
    scale = trusted_counts.total() / raw_counts.total()
    docs_df = create_documents_df(spark, enumerate(texts))

    for row in score_quality(docs_df, docs_df.filter("doc_id < 2")).collect():
        log_ratios = [
            math.log((trusted_counts[ngram] + 2) / (raw_counts[ngram] * scale + 2))
            for ngram in extract_ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-3
        )


def test_rejects_junk_and_keeps_unlabelled_prose_without_python_udfs_or_shuffle(spark):
    junk_rows = [(100 + i, prose(100 + i, 200).replace(" ", " | ")) for i in range(3)]
    docs_df = create_documents_df(
        spark, [*((doc_id, prose(doc_id, 200)) for doc_id in range(30)), *junk_rows]
    )
    positive_labels = [(doc_id, 1) for doc_id in (*range(10), 3, None, 999)]
    labels_df = table(
        spark, [*positive_labels, (100, 0), (101, None)], "doc_id long, quality int"
    )

    scored_df = score_quality(docs_df, select_trusted_documents(docs_df, labels_df))

    assert {row.doc_id for row in scored_df.collect() if row.kept} == set(range(30))
    assert not re.search(
        "Python|Arrow|Exchange", scored_df._jdf.queryExecution().simpleString()
    )


def test_keeps_good_text_duplicated_across_a_third_of_corpus(spark):
    duplicates = [(doc_id, prose(-1, 200)) for doc_id in range(100, 150)]
    docs_df = create_documents_df(
        spark,
        [*((doc_id, prose(2 + doc_id, 200)) for doc_id in range(100)), *duplicates],
    )

    assert (
        score_quality(docs_df, docs_df.filter("doc_id < 40"))
        .filter(~col("kept"))
        .isEmpty()
    )


def test_trusted_sample_respects_limit(spark):
    docs_df = create_documents_df(spark, ((doc_id, "text") for doc_id in range(500)))

    assert (
        select_trusted_documents(
            docs_df, docs_df.withColumn("quality", lit(1)), limit=5
        ).count()
        == 5
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            create_documents_df(spark, []), create_documents_df(spark, [(1, "text")])
        ).collect()
        == []
    )
