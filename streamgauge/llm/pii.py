"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text, such as at-signs, URL schemes and identifier
keywords. The parsers in :mod:`.pii_parsers` run only at those positions, so the running time is
linear in the text length for any input.
"""

from __future__ import annotations

from collections import Counter
from functools import cache
from string import digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from streamgauge.llm import pii_parsers as parsers
from streamgauge.llm.corpus import sanitized_text, with_fields
from streamgauge.llm.tasks import make_text_udf

_SCHEMES = "http https ftp sftp ssh postgres postgresql mysql mongodb redis".split()
_STREETS = "street avenue road lane boulevard st. ave. rd.".split()

# Maps each PII kind to its parser and anchors. Anchor matching is ASCII case-insensitive.
_DETECTORS = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ipv4, list(digits)),
    "card": (parsers.card, list(digits)),
    "phone": (parsers.phone, [f"+{digit}" for digit in digits]),
    "run_on_card": (parsers.run_on_card, list(digits)),
    "run_on_phone": (parsers.run_on_phone, [f"+{digit}" for digit in digits]),
    "veiled_email": (parsers.email, ["[at]", "(at)", " [at] ", " (at) "]),
    "local_phone": (
        parsers.local_phone,
        ["tel:", "tel.", "phone", "telephone", "mobile", "fax"],
    ),
    "ipv6": (parsers.ipv6, [":"]),
    "url": (parsers.personal_url, [f"{scheme}://" for scheme in _SCHEMES]),
    "street_address": (parsers.street_address, [f" {street}" for street in _STREETS]),
    "handle": (parsers.handle, ["@"]),
    "iban": (parsers.iban, ["iban", *digits]),
    "account": (
        parsers.account,
        ["account", "acct", "ssn", "passport", "social security"],
    ),
    "secret": (
        parsers.secret,
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
    ),
    "access_key": (parsers.access_key, ["akia", "ghp_", "sk_live_", "xoxb-"]),
    "private_key": (parsers.private_key, ["-----begin "]),
}
KINDS = tuple(_DETECTORS)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, masked_text string"
)


class Span(NamedTuple):
    """A PII match of one kind, covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Add the PII ``spans`` from :func:`find_spans` and a ``masked_text`` column that redacts them.

    Null text is treated as empty and has no spans. Each row is scanned in full and independently,
    without a shuffle, so ids and duplicate rows have no effect. Existing columns are preserved unless
    an output column has the same name. Empty input produces empty output.
    """
    return with_fields(
        docs,
        make_text_udf(docs.sparkSession, _scan_batch, _RESULT_SCHEMA)(sanitized_text()),
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted by start offset and then by ``KINDS`` order.

    Matches of each kind are leftmost and non-overlapping, and a match that fails validation is
    discarded entirely. Spans of different kinds can overlap.
    """
    spans, consumed = [], Counter()
    for last_idx, (anchor_length, kinds) in _build_automaton().iter(
        text.encode().lower().decode()
    ):
        start = last_idx + 1 - anchor_length
        end = last_idx + 1
        for kind in kinds:
            if start >= consumed[kind]:
                result = _DETECTORS[kind][0](text, start, end, consumed[kind])
                consumed[kind] = (
                    result.end if result.valid or result.end > end else consumed[kind]
                )
                if result.valid:
                    spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans merge under the first tag."""
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (_, anchors) in _DETECTORS.items():
        for anchor in anchors:
            _, kinds = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*kinds, kind)))
    automaton.make_automaton()
    return automaton


def _scan_batch(batch: pa.Array) -> pa.Array:
    texts = batch.to_pylist()
    spans = list(map(find_spans, texts))
    columns = pa.array(spans, pa.list_(_SPAN_TYPE)), pa.array(
        map(mask, texts, spans), pa.string()
    )
    return pa.StructArray.from_arrays(columns, ["spans", "masked_text"])
