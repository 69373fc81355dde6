"""Jobs that run each operator on its full input table, as functions of ``(spark, data_dir)``.

These jobs are for auditing a corpus. They report one row per document, page, chunk or hit, with
digests instead of texts and tokens, so that two runs or two corpora are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    substring_index,
    transform,
    trim,
    when,
)

from streamgauge.llm import warc
from streamgauge.llm.block_max import quantize, top_k
from streamgauge.llm.bpe import BytePairCodec, encode_and_decode
from streamgauge.llm.packing import pack_documents
from streamgauge.llm.pii import mask_personal_data
from streamgauge.llm.quality import score_quality, select_trusted_documents
from streamgauge.llm.simhash import find_near_duplicate_groups
from streamgauge.llm.substring_dedup import remove_repeated_windows
from streamgauge.llm.suffix_dedup import remove_repeated_bytes
from streamgauge.llm.toxicity import fit_toxicity, score_toxicity
from streamgauge.llm.warc_format import MalformedArchiveError
from streamgauge.sources.tables import read_with_inferred_schema
from streamgauge.sources.workspace import new_unique_folder

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7
BASE_PII_KINDS = ("email", "ip", "card", "phone")

# Matches any run of whitespace other than a single space.
_IRREGULAR_SPACE = r"[ \t\n\x0B\f\r](?:(?<! )|[ \t\n\x0B\f\r])[ \t\n\x0B\f\r]*"


def load_standard_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the corpus tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.load(spark, f"{directory}/{VOCABULARY_FILE}")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to seekable, indexed WARC files, then read them back and report each record."""
    staging_dir = new_unique_folder(spark, "streams")
    archive_dir = new_unique_folder(spark, "archives", output_dir)
    warc.write_pages(
        read_with_inferred_schema(spark, data_dir, "pages"), staging_dir.path
    )
    files = warc.normalise_archives(spark, staging_dir.path, archive_dir.path)
    if failed_file := files.filter(col("error").isNotNull()).first():
        raise MalformedArchiveError(f"{failed_file.source}: {failed_file.error}")

    fields = col("fields")
    payload = col("payload")
    is_revisit = fields["warc-type"] == "revisit"
    size = when(is_revisit, col("http_fields")["content-length"].cast("long"))
    digest = when(is_revisit, substring_index(fields["warc-payload-digest"], ":", -1))
    return warc.read_records(warc.read_index(spark, archive_dir.path)).select(
        fields["page-id"].cast("long").alias("page_id"),
        size.otherwise(length(payload)).alias("payload_bytes"),
        digest.otherwise(warc.payload_digest(payload)).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each document after deduplicating 20-word passages, keeping the first occurrence."""
    normalized_text = trim(regexp_replace("kept_text", _IRREGULAR_SPACE, " "))
    return remove_repeated_windows(_read_documents(spark, data_dir), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    codec = load_standard_codec(spark, tokenizer_dir)
    chunks = pack_documents(
        _read_documents(spark, data_dir), codec, SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner product matches among all rows for each ``vec_id`` divisible by 50."""
    vectors = quantize(
        read_with_inferred_schema(spark, data_dir, "embeddings"), scale=256
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each document after removing duplicated substrings of at least 400 bytes."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle=4, radius=4
    )
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, and whether it passes the quality filter."""
    docs = _read_documents(spark, data_dir)
    labels = read_with_inferred_schema(spark, data_dir, "labels")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = score_quality(docs, select_trusted_documents(docs, labels))
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the ids and text."""
    codec = load_standard_codec(spark, tokenizer_dir)
    return encode_and_decode(_read_documents(spark, data_dir), codec).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the ids is held out of training for evaluation."""
    docs = _read_documents(spark, data_dir)
    labels = read_with_inferred_schema(spark, data_dir, "labels")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's emails, IP addresses, card and phone numbers, and list all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return mask_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
