"""Helpers for document text and keys, and for adding results to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from streamgauge.llm.tasks import ship_library

INTERVALS_SCHEMA = "array<struct<start: long, end: long>>"

_MAX_ID = 2**63 - 1


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string, and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def sample_by_id_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest ``doc_id`` hashes.

    Rows are pre-filtered so that the task applying the limit receives few extra rows.
    """
    id_hash = xxhash64("doc_id")
    expected_rank = (id_hash / 2.0**64 + 0.5) * df.agg(count("*")).scalar()
    return (
        df.filter(expected_rank < 2 * limit + 100)
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with their total text size and a composite sort key (``id``, ``variant``).

    The id is ``doc_id``, with nulls sorted last. The variant is a checksum that distinguishes texts
    sharing an id. When ids are unique it is a constant 0, which adds no overhead.
    """

    docs: DataFrame
    text_bytes: int
    ids_repeat: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        ship_library(docs.sparkSession)
        text_bytes, has_duplicate_ids = docs.agg(
            F.sum(octet_length("text")), count("*") > count_distinct(_sortable_doc_id())
        ).first()
        return cls(docs, text_bytes or 0, has_duplicate_ids)

    def texts(self, share: float = 1.0) -> DataFrame:
        """Return ``id``, ``variant`` and ``text`` for all rows, or a random sample for estimates.

        Each partition is sorted so that a retried task sees the same batches.
        """
        docs = self.docs if share >= 1 else self.docs.sample(share, seed=0)
        keyed_df = docs.select(
            _sortable_doc_id().alias("id"),
            self._variant().alias("variant"),
            sanitized_text().alias("text"),
        )
        return keyed_df.sortWithinPartitions("id", "variant")

    def with_findings(
        self, findings: DataFrame, transform: Callable[[Column], Column]
    ) -> DataFrame:
        """Left join ``findings`` to the documents and add the fields of ``transform(finding)``.

        ``findings`` must have at most one row per key. ``transform`` receives that row as a struct,
        or null if there is no match.
        """
        temp_col = unused_column_name(self.docs)
        finding = col(temp_col)
        join_condition = (finding["id"] == _sortable_doc_id()) & (
            finding["variant"] == self._variant()
        )
        joined_df = self.docs.join(
            findings.select(F.struct("*").alias(temp_col)), join_condition, "left"
        )
        return with_fields(joined_df, transform(finding)).drop(temp_col)

    def _variant(self) -> Column:
        return crc32(sanitized_text()) if self.ids_repeat else lit(0).cast("long")


def _sortable_doc_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
