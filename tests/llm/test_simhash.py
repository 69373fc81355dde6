"""Tests for SimHash fingerprints, near-duplicate edges and connected components."""

from __future__ import annotations

import random

import pytest

from streamgauge.llm.components import connected_components
from streamgauge.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm import plain
from tests.llm.samples import (
    create_documents_df,
    to_comparable_rows,
    edge_case_documents,
    table,
)


def expected_groups(rows):
    fingerprints = [plain.simhash(text) for _, text in rows]
    return [
        [
            (*row, fingerprint)
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in component
        ]
        for component in plain.components(set(fingerprints), radius=4)
    ]


def min_doc_id(group):
    return min((doc_id for doc_id, *_ in group if doc_id is not None), default=None)


def test_edge_case_groups_match_reference(spark, nothing_fits_broadcast):
    actual = find_near_duplicate_groups(
        create_documents_df(spark, edge_case_documents())
    ).collect()

    assert to_comparable_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_comparable_rows(
        (doc_id, fingerprint, min_doc_id(group))
        for group in expected_groups(edge_case_documents())
        for doc_id, _, fingerprint in group
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    docs_df = create_documents_df(spark, edge_case_documents())

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert to_comparable_rows(
        deduplicated_df.select("doc_id").collect()
    ) == to_comparable_rows(
        [min_doc_id(group)] for group in expected_groups(edge_case_documents())
    )


@pytest.mark.parametrize(
    ("radius", "stem_variants"), [(0, 50), (3, 1 << 19), (4, 20_000)]
)
def test_components_match_all_pairs_reference_with_skewed_fingerprints(
    spark, radius, stem_variants
):
    rng = random.Random(radius)

    def flip_random_bits(fingerprint, bit_positions):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 6))
        )

    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(100):
        fingerprints.append(flip_random_bits(rng.choice(fingerprints), range(64)))
    fingerprints = {
        *fingerprints,
        *(flip_random_bits(fingerprints[0], range(6, 30)) for _ in range(120)),
    }
    signed_df = table(
        spark,
        ([value - (value >> 63 << 64)] for value in fingerprints),
        "fingerprint long",
    )

    node_roots = connected_components(
        build_fingerprint_edges(signed_df, radius, stem_variants)
    ).collect()

    nodes_by_root = {}
    for node, root in node_roots:
        nodes_by_root.setdefault(root, {root % 2**64}).add(node % 2**64)
    expected = [
        group for group in plain.components(fingerprints, radius) if len(group) > 1
    ]
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(map(sorted, expected))


def test_long_chain_converges_to_single_root(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges_df = table(
        spark,
        [*zip(chain, chain[1:]), (200, 201), (201, 200), (7, 7)],
        "a long, b long",
    )

    roots = dict(connected_components(edges_df, links_per_task=15).collect())

    assert roots == {201: 200} | dict.fromkeys(range(1, 100), 0)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
