"""Adapters that run an operator as a pipeline stage while preserving the input columns.

The operator receives ``doc_id`` and ``text``. All other columns are packed into a single struct, so
they pass through unchanged even if the operator creates columns with the same names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, struct, when

Operator = Callable[[DataFrame], DataFrame]

_OPERATOR_COLUMNS = ("doc_id", "text")


def filter_documents(
    docs: DataFrame, operator: Operator, predicate_col: str
) -> DataFrame:
    """Return the documents for which the operator's ``predicate_col`` column is true."""
    return _unpack_passthrough_columns(
        operator(_pack_passthrough_columns(docs)).filter(col(predicate_col)), docs
    )


def rewrite_texts(docs: DataFrame, operator: Operator, new_text_col: str) -> DataFrame:
    """Replace ``text`` with the operator's ``new_text_col``, updating ``n_chars`` if it changed."""
    is_changed = col(new_text_col) != col("text")
    rewritten_df = operator(_pack_passthrough_columns(docs)).withColumns(
        {
            "text": when(col("text").isNotNull(), col(new_text_col)),
            "n_chars": when(is_changed, length(new_text_col)),
        }
    )
    return _unpack_passthrough_columns(rewritten_df, docs, updated="n_chars")


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    renamed_df = docs.toDF(
        *map(_internal_column_name, range(len(docs.columns)), docs.columns)
    )
    operator_cols = [name for name in renamed_df.columns if name in _OPERATOR_COLUMNS]
    passthrough_cols = [
        name for name in renamed_df.columns if name not in _OPERATOR_COLUMNS
    ]
    return renamed_df.select(*operator_cols, struct(*passthrough_cols).alias("others"))


def _unpack_passthrough_columns(
    packed_df: DataFrame, docs: DataFrame, updated: str | None = None
) -> DataFrame:
    def restore_column(place: int, name: str) -> Column:
        internal_name = _internal_column_name(place, name)
        value = (
            col(internal_name)
            if internal_name in _OPERATOR_COLUMNS
            else col("others")[internal_name]
        )
        if name == updated:
            value = coalesce(col(name).cast(docs.schema[place].dataType), value)
        return value.alias(name)

    return packed_df.select(
        *map(restore_column, range(len(docs.columns)), docs.columns)
    )


def _internal_column_name(place: int, name: str) -> str:
    return name.lower() if name.lower() in _OPERATOR_COLUMNS else f"column_{place}"
