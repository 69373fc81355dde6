"""Write pages as WARC, convert whole-file gzip archives to a seekable form, and read by offset.

A single-stream gzip archive is not splittable, so one task must read it from the start. Normalising
decompresses it once and rewrites each record as its own gzip member, with a sidecar offset index.
The result is still a valid ``.warc.gz`` and supports parallel, random-access reads.
"""

from __future__ import annotations

import gzip
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_hexdigest

from streamgauge.functions.numbers import floor_div
from streamgauge.llm import warc_format
from streamgauge.llm.tasks import (
    SLICE_BYTES,
    bucket_count,
    shuffle_cleanup,
    settle,
    ship_library,
)
from streamgauge.operators.lookup import lookup_join
from streamgauge.sources.files import Location
from streamgauge.sources.tables import BYTES_PER_TASK

INDEX_SUFFIX = ".idx"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets: the one Spark's conv() produces, and the one RFC 4648 defines.
_NUMERIC_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "skipped_bytes": pa.int64(),
        "error": pa.string(),
    }
)
_INDEX_SCHEMA = "archive string, offset long, length long, type string, record_id string, uri string"
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": _FIELDS_TYPE,
        "http_fields": _FIELDS_TYPE,
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Spark writes each file as a single gzip stream. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a ``response``, and
    the others become ``revisit`` records with its digest and length but no payload.

    Null html becomes an empty payload. A null url becomes ``about:blank``, and line breaks in urls
    are escaped. Null ids sort lowest, and rows that tie for the largest id are all responses.
    Other columns are ignored, and empty input produces archives with no records.
    """
    payload = coalesce("html", lit(""))
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    joined_df = lookup_join(
        pages, settle(originals), "content", spread_by=["page_id", "url"]
    )
    records_df = joined_df.select(_format_record(date or datetime.now(timezone.utc)))
    writer = records_df.write.option("zlib.compress.level", "BEST_SPEED")
    with shuffle_cleanup(pages.sparkSession):
        writer.text(
            output_dir, compression="gzip", lineSep=warc_format.RECORD_END.decode()
        )


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, as used in WARC headers.

    Each group of ten hex digits encodes to eight Base32 characters.
    """

    def hex_to_base32(digest: Column) -> Column:
        parts = (
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return concat(*(lpad(part, 8, "0") for part in parts))

    digits = transform(array(sha1(payload)), hex_to_base32)[0]
    return translate(digits, _NUMERIC_BASE32, _RFC_BASE32)


def _format_record(date: datetime) -> Column:
    def format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
        lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))

    def build_record_id(page_id_col: str) -> Column:
        digest = md5(concat_ws(":", F.hex("content"), page_id_col))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("payload"),
        },
    )
    url = coalesce("url", lit("about:blank"))
    for line_break in "\r\n":
        url = replace(url, lit(line_break), lit(quote(line_break)))
    # Fields with null values are omitted from the header.
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(col("payload"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(format_header("WARC/1.1", fields), http_header, body)


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 3
) -> DataFrame:
    """Rewrite and index each gzipped archive under ``source`` into the empty directory ``target``.

    Record bytes are preserved. Returns one row per file: its ``source``, the new ``archive``, the
    number of ``records``, and the first ``error``, if any. Unparseable lines between records count
    as ``skipped_bytes`` and do not affect later records; a truncated file keeps its complete
    records. Multi-member gzip input is also supported. Tasks are safe to retry: each streams one
    file at a time to a hidden temporary path, buffering one compressed record, and renames the
    file on completion.
    """
    ship_library(spark)
    target_dir = Location(spark, target)
    if target_dir.names():
        raise FileExistsError(f"{target} is not empty")
    target_dir.make_folder()
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths_df = reader.load(Location(spark, source).pattern).select("path")
    partitioned_df = paths_df.repartitionByRange(max(1, paths_df.count()), "path")
    normalise = partial(_normalise_files, target_dir.uri, level)
    return settle(
        partitioned_df.mapInArrow(normalise, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the location, type, id and URI of each record in a directory of normalised archives."""
    location = Location(spark, archive_dir)
    reader = spark.read.schema(_INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    index_df = reader.json(location.pattern, mode="FAILFAST")
    return index_df.withColumn("archive", concat(lit(f"{location.uri}/"), "archive"))


def read_records(index_df: DataFrame, split_bytes: int = 1 << 20) -> DataFrame:
    """Read the records referenced by :func:`read_index` rows, fetching only their byte ranges.

    Each row has ``archive``, ``offset``, WARC ``fields``, ``http_fields`` and ``payload``; field
    names are lower-cased. Archives are distributed across tasks in splits of ``split_bytes``.
    """
    spark = index_df.sparkSession
    ship_library(spark)
    ranges = index_df.select("archive", "offset", "length")
    num_tasks = bucket_count(
        spark, ranges.agg(F.sum("length")).first()[0] or 0, BYTES_PER_TASK
    )
    splits_df = ranges.repartition(
        num_tasks, "archive", floor_div(col("offset"), split_bytes)
    )
    sorted_df = splits_df.sortWithinPartitions("archive", "offset")
    return sorted_df.mapInArrow(_read_members, from_arrow_schema(_RECORD_SCHEMA))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop path, which is not URL-encoded."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{path.lstrip('/')}"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _normalise_files(
    target: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = [
            _normalise_file(path, target, level) for path in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)


def _normalise_file(source: str, target: str, level: int) -> dict:
    (source_fs, source_path), (target_fs, target_dir) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    stem = posixpath.basename(source).partition(".")[0]
    name = f"{stem}-{xxh64_hexdigest(source.encode())}.warc.gz"
    temp_path = f"{target_dir}/_draft-{uuid.uuid4().hex}"
    report = {
        "source": source,
        "archive": f"{target}/{name}",
        "records": 0,
        "skipped_bytes": 0,
    }
    with (
        source_fs.open_input_stream(source_path, compression=None) as compressed,
        target_fs.open_output_stream(temp_path, None, SLICE_BYTES) as archive,
        target_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, None, SLICE_BYTES
        ) as index,
    ):
        try:
            for record in warc_format.records(
                gzip.GzipFile(fileobj=compressed, mode="rb")
            ):
                if isinstance(record, warc_format.CorruptSpan):
                    report["skipped_bytes"] += record.size
                    report.setdefault("error", record.reason)
                    continue
                fields, chunks = record
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": archive.write(warc_format.compress_member(chunks, level)),
                    "type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "uri": fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                report["records"] += 1
        except (
            warc_format.MalformedArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as exc:
            report.setdefault("error", str(exc))
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(temp_path + suffix, f"{target_dir}/{name}{suffix}")
    return report


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    rows, buffered_bytes = [], 0
    for archive, members in groupby(entries, itemgetter("archive")):
        filesystem, path = _resolve_filesystem(archive)
        with filesystem.open_input_file(path) as file:
            for entry in members:
                parts = warc_format.parse_member(
                    file.read_at(entry["length"], entry["offset"])
                )
                rows.append(
                    dict(zip(_RECORD_SCHEMA.names, (archive, entry["offset"], *parts)))
                )
                buffered_bytes += entry["length"] + len(rows[-1]["payload"])
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
