"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the corpus tables. All stages except the last preserve the input columns, and stages that rewrite
``text`` also update ``n_chars``. Each stage's output is checkpointed to Parquet before the next
stage reads it, so losing an executor only requires recomputing part of one stage.

All stages process texts of any length without truncation and return empty output for empty input.
Extra columns pass through unchanged, including nulls, even if their names collide with an
operator's internal columns.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streamgauge.llm import jobs
from streamgauge.llm.packing import assemble_sequences, pack_documents
from streamgauge.llm.pii import mask_personal_data
from streamgauge.llm.quality import score_quality, select_trusted_documents
from streamgauge.llm.results import StageResultStore
from streamgauge.llm.simhash import drop_near_duplicates
from streamgauge.llm.stages import filter_documents, rewrite_texts
from streamgauge.llm.substring_dedup import remove_repeated_windows
from streamgauge.session import build_session
from streamgauge.sources.tables import read_with_inferred_schema, table_location
from streamgauge.sources.workspace import get_job_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, repetitive and short documents, including null and empty texts.

    Documents marked as good in ``labels`` form the trusted reference set. Duplicate rows are
    either all kept or all dropped.
    """
    trusted_docs = select_trusted_documents(
        docs, read_with_inferred_schema(spark, sf_dir, "labels")
    )
    return filter_documents(docs, lambda df: score_quality(df, trusted_docs), "kept")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate cluster.

    Exact duplicates belong to the same cluster. All null texts and texts with no words form a
    single cluster.
    """
    return drop_near_duplicates(docs, shingle=4, radius=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 20 or more words that occur earlier in the corpus.

    All rows are retained, even if their entire text is removed. Null texts stay null, and
    duplicate rows produce identical output.
    """
    return rewrite_texts(
        docs, lambda df: remove_repeated_windows(df, window=20), "kept_text"
    )


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholder tags, preserving all rows and null texts."""
    return rewrite_texts(docs, mask_personal_data, "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into sequences with document lineage. Null text counts as empty."""
    segments = pack_documents(
        docs, jobs.load_standard_codec(spark), jobs.SEQUENCE_LENGTH, jobs.EOS_TOKEN_ID
    )
    return assemble_sequences(segments, jobs.SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("pii", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build training sequences from the ``documents`` table. Empty input yields no sequences.

    If ``output_dir`` is set, each stage's output is saved under it in ``corpus_pipeline/NAME``, and
    a rerun resumes after the last completed stage. Resuming fails if the input files have changed.
    """
    input_locations = (
        table_location(spark, sf_dir, name) for name in ("documents", "labels")
    )
    result_store = StageResultStore(
        get_job_folder(spark, "corpus_pipeline", output_dir), input_locations
    )
    df = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = result_store.of(name, partial(stage, spark, df, sf_dir))
    return df


def main(argv: Sequence[str] | None = None) -> None:
    """Convert a corpus into training sequences, or resume an interrupted run."""
    parser = ArgumentParser(description=main.__doc__)
    add_argument = partial(parser.add_argument, required=True, metavar="FOLDER")
    add_argument("--data", help="holds documents.parquet and labels.parquet")
    add_argument("--output-dir", help="gets a table per stage")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("streamgauge").setLevel(logging.INFO)
    run(SparkSession.getActiveSession() or build_session(), args.data, args.output_dir)


if __name__ == "__main__":
    main()
