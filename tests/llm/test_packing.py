"""Tests for packing tokenized documents into fixed-length sequences."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pytest

from streamgauge.llm.packing import assemble_sequences, pack_documents
from tests.llm.samples import (
    create_documents_df,
    to_comparable_rows,
    edge_case_documents,
)


def test_documents_round_trip_through_packed_sequences(spark, codec, library):
    docs_df = create_documents_df(spark, edge_case_documents()).repartition(7)

    segments_df = pack_documents(docs_df, codec, length=100, end_id=2)
    sequences = assemble_sequences(segments_df, 100).orderBy("sequence_id").collect()

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}
    rebuilt = []
    for row in sequences:
        token_ids, lengths = np.frombuffer(row.token_ids, "<u4"), [
            segment.length for segment in row.boundaries
        ]
        assert [segment.offset for segment in row.boundaries] == [
            0,
            *accumulate(lengths[:-1]),
        ]
        assert row.doc_ids == [segment.doc_id for segment in row.boundaries]
        for segment in row.boundaries:
            if segment.start == 0:
                rebuilt.append((segment.doc_id, segment.doc_tokens, []))
            assert (segment.doc_id, segment.start) == (
                rebuilt[-1][0],
                len(rebuilt[-1][2]),
            )
            rebuilt[-1][2].extend(
                token_ids[segment.offset : segment.offset + segment.length].tolist()
            )
    encoded = [
        (doc_id, [*library.encode(text or "").ids, 2])
        for doc_id, text in edge_case_documents()
    ]
    assert to_comparable_rows(rebuilt) == to_comparable_rows(
        (doc_id, len(token_ids), token_ids) for doc_id, token_ids in encoded
    )


@pytest.mark.parametrize(
    ("count", "last"), [(11, [2, 2, 2, 9, 9, 9, 9, 9]), (12, [2] * 4), (16, [2] * 8)]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, codec, count, last):
    segments_df = pack_documents(
        create_documents_df(spark, enumerate([""] * count)), codec, 8, end_id=2
    )

    sequences = (
        assemble_sequences(segments_df, 8, pad_id=9).orderBy("sequence_id").collect()
    )

    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in sequences] == [
        [2] * 8,
        last,
    ]


def test_empty_input_returns_no_sequences(spark, codec):
    assert (
        assemble_sequences(
            pack_documents(create_documents_df(spark, []), codec, 8, 2), 8
        ).collect()
        == []
    )
