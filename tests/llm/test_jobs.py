"""Test the audit jobs on sample data against SQL, reference implementations and held-out labels."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from streamgauge.llm import jobs
from tests.llm import plain
from tests.llm.samples import create_documents_df
from tests.support.compare import assert_matches_sql


def column_by_id(data_dir, table_name, column):
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.fixture(scope="module")
def texts(sample_data):
    return column_by_id(sample_data, "documents", "text")


@pytest.mark.parametrize(
    "job",
    [
        jobs.archive_pages,
        jobs.repeated_passage_report,
        jobs.nearest_embeddings,
        jobs.quality_report,
    ],
)
def test_job_matches_reference_sql(spark, sample_data, job):
    assert_matches_sql(job, spark, sample_data)


def test_kept_sha256_ignores_whitespace(spark, tmp_path):
    docs = create_documents_df(
        spark, enumerate(["a b c", "\n a\tb \x0b\r c  ", " a  b\x0cc\n"])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    actual = jobs.repeated_passage_report(spark, str(tmp_path)).collect()

    assert {row.kept_sha256 for row in actual} == {sha256(b"a b c").hexdigest()}


def test_repeated_bytes_report(spark, sample_data, texts):
    actual = jobs.repeated_bytes_report(spark, sample_data).collect()

    doc_bytes = [texts[row.doc_id].encode() for row in actual]
    assert len(actual) == len(texts)
    for row, text, removed in zip(
        actual, doc_bytes, plain.find_repeated_byte_positions(doc_bytes, 400)
    ):
        digest = sha256(bytes(byte for i, byte in enumerate(text) if i not in removed))
        assert row[1:] == (
            len(text),
            len(removed),
            len(plain.to_intervals(removed)),
            digest.hexdigest(),
        )


def test_near_duplicate_report(spark, sample_data, texts):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    groups = plain.components(set(fingerprints.values()), radius=4)
    members = [
        [doc_id for doc_id in fingerprints if fingerprints[doc_id] in group]
        for group in groups
    ]

    assert sorted(jobs.near_duplicate_report(spark, sample_data).collect()) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(ids))
        for ids in members
        for doc_id in ids
    )


def test_token_reports(spark, sample_data, texts, library):
    ids_by_doc = {doc_id: library.encode(text).ids for doc_id, text in texts.items()}

    def to_bytes(token_ids):
        return np.array(token_ids, "<u4").tobytes()

    assert {
        row[0]: row[1:] for row in jobs.token_round_trip(spark, sample_data).collect()
    } == {
        doc_id: (
            len(ids),
            sha256(to_bytes(ids)).hexdigest(),
            sha256(library.decode(ids, False).encode()).hexdigest(),
        )
        for doc_id, ids in ids_by_doc.items()
    }
    chunks = jobs.packing_report(spark, sample_data).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(ids) + 1 for ids in ids_by_doc.values()
    )
    assert max(chunk.offset + chunk.length for chunk in chunks) == 4096
    for chunk in chunks:
        ids = [*ids_by_doc[chunk.doc_id], 2][chunk.start :][: chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(to_bytes(ids))


def test_personal_data_report(spark, sample_data, texts):
    actual = jobs.personal_data_report(spark, sample_data).collect()

    assert len(actual) == len(texts)
    for row in actual:
        spans = [
            ":".join(map(str, span)) for span in plain.base_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(kind in span for span in spans) for kind in jobs.BASE_PII_KINDS
        )
        assert set(spans) <= set(row.spans.split(","))


def test_quality_filter_agrees_with_labels(spark, sample_data):
    labels = column_by_id(sample_data, "labels", "quality")

    actual = jobs.quality_report(spark, sample_data).collect()

    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept for row in eval_rows if labels[row.doc_id] == 1]) > 0.99
    assert np.mean([row.kept for row in eval_rows if labels[row.doc_id] == 0]) < 0.1


def test_detects_toxicity_in_held_out_documents(spark, sample_data):
    labels = column_by_id(sample_data, "labels", "toxic")

    actual = jobs.toxicity_report(spark, sample_data).collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    assert all(row.predicted == (row.score >= 0.7) for row in actual)
    eval_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted for row in eval_rows if labels[row.doc_id] == 1]) > 0.5
    )
    assert (
        np.mean([row.predicted for row in eval_rows if labels[row.doc_id] == 0]) < 0.05
    )
