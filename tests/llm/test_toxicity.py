"""Tests for the GRU toxicity classifier and its training. The insults are made-up words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from streamgauge.llm import gru
from streamgauge.llm.toxicity import (
    fit_toxicity,
    score_toxicity,
    sample_training_examples,
)
from streamgauge.llm.toxicity_model import TokenizedTexts, ModelSettings
from tests.llm.samples import (
    create_documents_df,
    to_comparable_rows,
    edge_case_documents,
    prose,
    table,
)

INSULTS = ["zorkwit", "Blarghead!", "snivvelpox,"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, (insulting if doc_id % 3 == 0 else prose)(1000 + doc_id, 80))
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in rows]
    labels += [(0, 0), (1, None), (None, 1), (999, 1)]
    return fit_toxicity(
        create_documents_df(spark, [*rows, rows[0], (3, None)]),
        table(spark, labels, LABEL_SCHEMA),
    )


def make_small_network():
    rng = np.random.default_rng(0)
    initial_parameters = gru.initial_parameters(3, 2, rng)
    parameters = {
        name: rng.normal(size=value.shape) for name, value in initial_parameters.items()
    }
    return parameters, rng.normal(size=(5, 3, 2)), np.arange(5)[:, None] < [5, 3]


def test_gradients_match_finite_differences():
    parameters, inputs, mask = make_small_network()

    d_parameters, d_inputs = gru.gradients(
        parameters, inputs, mask, lambda logits: 2 * logits
    )

    for values, gradient in [
        (inputs, d_inputs),
        *((parameters[name], d_parameters[name]) for name in parameters),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append((gru.logits(parameters, inputs, mask) ** 2).sum())
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_padding_does_not_change_logits():
    parameters, inputs, mask = make_small_network()

    padded_logits = gru.logits(parameters, inputs, mask)
    unpadded_logits = gru.logits(parameters, inputs[:3], mask[:3])

    assert padded_logits[1] == pytest.approx(unpadded_logits[1])


@pytest.mark.parametrize(
    ("words", "starts"),
    [(0, []), (1, [0]), (64, [0]), (65, [0, 1]), (112, [0, 48]), (113, [0, 48, 49])],
)
def test_windows_overlap_and_cover_all_tokens(words, starts):
    tokenized = TokenizedTexts.of(pa.array([" ".join(map(str, range(words)))]))

    _, token_ids, mask = tokenized.windows(np.array([0]), ModelSettings())

    assert token_ids[0].tolist() == starts
    assert set(token_ids[mask]) == set(range(words))


def test_training_caps_word_length_and_windows_per_example():
    tokenized = TokenizedTexts.of(pa.array(["é" * 400_001]))

    text_indices, _, _ = tokenized.windows(
        np.array([0]), ModelSettings(), np.random.default_rng(0)
    )

    assert (tokenized.words.to_pylist(), len(tokenized.places)) == (
        ["é" * 40, "é"],
        10_001,
    )
    assert len(text_indices) == ModelSettings().windows_per_example


def test_sampling_limits_large_examples_without_dropping_small_ones(spark):
    sizes = [10] * 40 + [900] * 10 + [50_000] * 10
    docs_df = create_documents_df(
        spark, ((doc_id, "x" * size) for doc_id, size in enumerate(sizes))
    )
    labels_df = table(
        spark, ((doc_id, 1) for doc_id in range(len(sizes))), LABEL_SCHEMA
    )

    examples = sample_training_examples(
        docs_df, labels_df, max_examples=100, max_bytes=1000
    ).collect()

    assert sorted(len(row.text) for row in examples) == [10] * 40 + [900]


def test_classifies_unseen_documents_regardless_of_insult_position(spark, model):
    toxic_texts = [insulting(seed, 80) for seed in range(30)] + [
        f"{prose(1, 20_000)} {insulting(1, 20)}"
    ]
    rows = [
        *((1, text) for text in toxic_texts),
        *((0, prose(seed, 300)) for seed in range(30)),
    ]

    scored = score_toxicity(create_documents_df(spark, rows), model).collect()

    assert [row.score >= 0.7 for row in scored] == [bool(row.doc_id) for row in scored]


def test_edge_case_documents_score_as_non_toxic(spark, model):
    scored = score_toxicity(
        create_documents_df(spark, edge_case_documents()), model
    ).collect()

    assert to_comparable_rows(
        (row.doc_id, row.text) for row in scored
    ) == to_comparable_rows(edge_case_documents())
    assert all(0 <= row.score < 0.7 for row in scored)
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = create_documents_df(spark, [(1, insulting(1, 80))])

    untrained_model = fit_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))

    assert score_toxicity(docs_df, untrained_model).first().score == 0
