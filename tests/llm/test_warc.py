"""Tests for writing, normalising and reading WARC files. All pages and records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from streamgauge.llm import warc
from streamgauge.llm.jobs import archive_pages
from tests.llm.samples import to_comparable_rows, table

PAGE_SCHEMA = "page_id long, url string, html string, payload string, original string"


def record(page_id, block, line_end=b"\r\n"):
    header_lines = [
        b"WARC/1.0",
        b"warc-type: resource",
        b"WARC-Target-URI:",
        b"\thttp://example.org/%d" % page_id,
        b"Content-Length: %d" % len(block),
    ]
    return line_end.join([*header_lines, b"", block]) + b"\r\n\r\n"


def normalise(spark, tmp_path, **files):
    source_dir = tmp_path / "as found 100%"
    target_dir = tmp_path / "seekable [1]"
    source_dir.mkdir()
    for name, content in files.items():
        (source_dir / f"{name}.warc.gz").write_bytes(content)
    reports = warc.normalise_archives(spark, str(source_dir), str(target_dir)).collect()
    return {Path(row.source).name.partition(".")[0]: row for row in reports}, target_dir


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    blocks = [
        b"",
        random.Random(0).randbytes(3 << 20),
        record(9, b"nested"),
        b"\n\r\n\n\nend",
    ]
    records = [record(page_id, block) for page_id, block in enumerate(blocks[:3])]
    records.append(record(3, blocks[3], line_end=b"\n"))

    reports, target_dir = normalise(
        spark, tmp_path, whole=gzip.compress(b"".join(records), 1)
    )

    assert (reports["whole"].records, reports["whole"].error) == (4, None)
    archive, sidecar = sorted(target_dir.iterdir())
    content = archive.read_bytes()
    index_df = warc.read_index(spark, str(target_dir)).orderBy("offset")
    assert sidecar.name == f"{archive.name}.idx"
    assert gzip.decompress(content) == b"".join(records)
    members = [content[row.offset :][: row.length] for row in index_df.collect()]
    assert list(map(gzip.decompress, members)) == records
    assert [
        row.payload for row in warc.read_records(index_df).orderBy("offset").collect()
    ] == blocks
    (selected,) = warc.read_records(
        index_df.filter("uri = 'http://example.org/2'")
    ).collect()
    assert (selected.fields["warc-type"], selected.payload) == ("resource", blocks[2])


def test_reports_corrupt_files_and_keeps_complete_records(spark, tmp_path):
    valid_record = record(0, b"good")
    large_record = record(1, random.Random(0).randbytes(1 << 20))
    # All but the first two files are intentionally corrupted.
    files = {
        "members": gzip.compress(valid_record) * 2,
        "no_records": gzip.compress(b""),
        "cut_stream": gzip.compress(valid_record + large_record)[:-1000],
        "cut_record": gzip.compress(valid_record + large_record[:-1000]),
        "bad_length": gzip.compress(
            valid_record + valid_record.replace(b": 4", b": x")
        ),
        "no_gzip": b"plain text",
    }

    reports, target_dir = normalise(spark, tmp_path, **files)

    assert [reports[name].records for name in files] == [2, 0, 1, 1, 1, 0]
    assert [name for name in files if not reports[name].error] == [
        "members",
        "no_records",
    ]
    actual = warc.read_records(warc.read_index(spark, str(target_dir))).collect()
    assert [row.payload for row in actual] == [b"good"] * 5


def test_skips_corrupt_bytes_without_losing_later_records(spark, tmp_path):
    # All of these are intentionally corrupted.
    corruptions = {
        "noise": b"\x00\xffnoise\nmore\n",
        "no_length": b"WARC/1.0\r\n\r\nblock\r\n",
        "absurd_length": b"WARC/1.0\r\nContent-Length: " + b"9" * 5000 + b"\r\n\r\n",
        "endless_header": b"WARC/1.0\r\nName: " + b"x" * (17 << 20) + b"\n",
    }
    before = record(0, b"before")
    after = record(1, b"after")
    files = {
        name: gzip.compress(before + corrupt_bytes + after, 1)
        for name, corrupt_bytes in corruptions.items()
    }

    reports, target_dir = normalise(spark, tmp_path, **files)

    for name, corrupt_bytes in corruptions.items():
        assert (reports[name].records, reports[name].skipped_bytes) == (
            2,
            len(corrupt_bytes),
        )
        assert reports[name].error
        content = (target_dir / Path(reports[name].archive).name).read_bytes()
        assert gzip.decompress(content) == before + after


def test_rejects_non_empty_target_directory(spark, tmp_path):
    (tmp_path / "precious").touch()

    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path))


def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, nothing_fits_broadcast
):
    edge_case_html = "<p>é😀\r\n\r\nWARC/1.1\r\n"
    large_html = "x" * 3_000_000
    pages = [
        (1, "http://example.org/\r\nWARC-Type: forged", edge_case_html, 7),
        (7, None, edge_case_html, None),
        (7, None, edge_case_html, None),
        (None, "", edge_case_html, 7),
        (2, "http://example.org/é", None, 3),
        (3, "http://example.org/", "", None),
        (-4, "http://example.org/", large_html, None),
        (None, None, "alone", None),
    ]
    table(spark, (page[:3] for page in pages), PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def build_expected_row(page_id, _, html, original_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    actual = archive_pages(spark, str(tmp_path)).collect()

    assert to_comparable_rows(actual) == to_comparable_rows(
        build_expected_row(*page) for page in pages
    )


def test_revisit_references_response_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages_df = table(
        spark,
        [(1, "a", "long"), (2, "b", "long"), (3, "c", "s"), (4, "d", "s")],
        PAGE_SCHEMA,
    )
    streams_dir = str(tmp_path / "streams")
    seekable_dir = str(tmp_path / "seekable")

    warc.write_pages(pages_df, streams_dir, min_revisit_bytes=4)
    warc.normalise_archives(spark, streams_dir, seekable_dir)

    records = warc.read_records(warc.read_index(spark, seekable_dir)).collect()
    records_by_url = {row.fields["warc-target-uri"]: row for row in records}
    assert [records_by_url[url].payload for url in "abcd"] == [b"", b"long", b"s", b"s"]
    assert (
        records_by_url["a"].fields["warc-refers-to"]
        == records_by_url["b"].fields["warc-record-id"]
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))

    assert archive_pages(spark, str(tmp_path)).collect() == []
