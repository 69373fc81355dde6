"""Test byte-pair encoding and decoding against the reference ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamgauge.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from streamgauge.llm.merges import MergeTable
from tests.llm.samples import (
    create_documents_df,
    to_comparable_rows,
    edge_case_documents,
    table,
)

EDGE_CASE_STRINGS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "it's",
        "'LL",
        "''s",
        "aaaaaaa",
        "12³",
    ),
    *("ΟΔΟΣ", "İ", "é", "́", " ", "\x1c", "\x85", "­", "ǅ", "👩‍👩‍👧", " ", "\n"),
]
texts = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=8), max_size=12
).map("".join)


def assert_matches_reference(codec, tokenizer, batch):
    encoded = codec.encode(pa.array(batch, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]

    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
    ] == expected
    assert codec.decode(encoded).to_pylist() == [
        tokenizer.decode(ids, False) for ids in expected
    ]


@settings(deadline=None, max_examples=200)
@given(batch=st.lists(texts, max_size=5))
def test_arbitrary_text_matches_reference(codec, library, batch):
    assert_matches_reference(codec, library, batch)


def test_latin_characters_match_reference_in_each_context(codec, library):
    assert_matches_reference(
        codec, library, [f"{c} a{c}b 1{c}2 .{c}'s" for c in map(chr, range(0x300))]
    )


def test_whitespace_preserving_vocabulary_round_trips():
    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    codec = BytePairCodec(json.loads(path.read_text(encoding="utf-8")))
    batch = [*EDGE_CASE_STRINGS, "  ".join(EDGE_CASE_STRINGS), ""]

    assert_matches_reference(codec, Tokenizer.from_file(str(path)), batch)
    assert codec.decode(codec.encode(pa.array(batch))).to_pylist() == batch


def test_merge_creating_higher_priority_pair_applies_one_position_at_a_time():
    a, b, ab, aba = range(4)
    merges = MergeTable(np.array([[ab, a, aba], [a, b, ab]]))

    symbols, lengths = merges.apply(np.array([a, b, a, b, b]), np.array([4, 1]))

    assert (symbols.tolist(), lengths.tolist()) == ([aba, b, b], [2, 1])


def test_edge_case_documents_match_reference(spark, codec, library):
    docs = create_documents_df(spark, edge_case_documents())

    actual = decode_documents(encode_documents(docs, codec), codec).collect()

    single_pass = encode_and_decode(docs, codec).collect()
    assert [row.asDict() for row in single_pass] == [row.asDict() for row in actual]
    assert to_comparable_rows(
        (row.doc_id, row.text) for row in actual
    ) == to_comparable_rows(edge_case_documents())
    for row in actual:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.token_ids) == (
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        assert row.decoded_text == library.decode(ids, False)


def test_decode_ignores_null_unknown_and_truncated_ids(spark, codec):
    # Deliberately corrupt input: an out-of-vocabulary id and a trailing byte.
    corrupt_ids = np.array([0, 2**32 - 1, 2], "<u4").tobytes() + b"\1"
    df = table(spark, [(None,), (corrupt_ids,)], "token_ids binary")

    assert [row.decoded_text for row in decode_documents(df, codec).collect()] == [
        "",
        "! #",
    ]


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        decode_documents(
            encode_documents(create_documents_df(spark, []), codec), codec
        ).collect()
        == []
    )
