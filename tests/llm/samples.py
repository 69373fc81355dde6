"""Small synthetic test corpora covering common edge cases for the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from streamgauge.sources.tables import create_small_df

Document = tuple[int | None, str | None]

# The operators' output and intermediate column names, plus two names that require escaping.
CONFLICTING_COLUMNS = (
    "id variant bucket start count fingerprint leader text_hash removed n_words kept kept_text "
    "spans masked_text token_ids score part others _spare a.b c`d"
).split()


def prose(seed: int, words: int) -> str:
    """Generate random text with short sentences and lines and few repeated words."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu mé na or qui ß ta ve".split()
    separators = [" "] * 9 + [". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(words)
    ).strip()


def edge_case_documents() -> list[Document]:
    """Return documents that cover common edge cases.

    Includes nulls, blanks, exact and near duplicates, shared passages, repetitive text, extreme
    and duplicate ids, and a very long text.
    """
    passage, original = prose(1, 120), prose(2, 300)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (9, original),
        (5, original),
        (6, original.replace(" ", "\t ", 7)),
        (7, f"{original[:700]} changed {original[700:]}"),
        (8, f"{prose(3, 60)} {passage} {prose(4, 60)}"),
        (-(2**63), f"{passage}\n\n{prose(5, 30)} {passage}"),
        (2**63 - 2, f"{prose(6, 80)} {passage}"),
        (10, "la " * 500),
        (11, "a" * 900),
        (12, "non breaking spaces 漢字 😀 ÉCOLE \x00 " + prose(7, 70)),
        (13, f"{prose(8, 30_000)} {passage}"),
        (14, prose(9, 150)),
        (14, prose(9, 150)),
        (15, prose(10, 90)),
        (15, f"{prose(11, 90)} {passage}"),
        (None, f"{passage} {prose(12, 90)}"),
        (None, None),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each of ``CONFLICTING_COLUMNS``."""
    docs = table(spark, rows, "doc_id long, text string")
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def to_comparable_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
