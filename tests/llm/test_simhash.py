"""Test SimHash fingerprints, pigeonhole joins and connected components against brute force."""

import random

import pytest

from docsheaf.llm.components import connected_components
from docsheaf.llm.frames import work_tables
from docsheaf.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.helpers import create_df, tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_noisy_documents,
    with_conflicting_columns,
)


def test_grouping_matches_brute_force_on_edge_cases_and_near_duplicates(
    spark, any_layout
):
    near_duplicates = [
        generate_prose(1, 400) + f" edit {n}" * (n % 4) for n in range(40)
    ]
    texts = dict(
        enumerate(
            [
                *near_duplicates,
                *EDGE_CASE_TEXTS,
                "TWO words",
                generate_prose(2, 40_000),
            ],
            -5,
        )
    )
    fingerprints, groups = brute_force.simhash_groups(texts)
    actual = tuples(group_near_duplicates(create_noisy_documents(spark, texts)))
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ] == [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in sorted(texts)]
    assert len(set(groups.values())) < len(set(fingerprints.values())) < len(texts)


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(0, 9), (1, 1), (2, 30), (3, 1_000)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, max_bucket
):
    rng = random.Random(7)
    flippable_bits = [0, 5, 20, 21, 31, 32, 41, 42, 62, 63]
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, n % 5))
        for n in range(200)
    }
    fingerprints = dict(
        enumerate([*cluster, *(rng.getrandbits(64) for _ in range(50))])
    )
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    nodes_df = create_df(spark, "node long, fingerprint long", *signed_rows)
    with work_tables(spark) as materialize:
        pairs = set(
            tuples(
                find_near_duplicate_pairs(
                    nodes_df, max_distance, max_bucket, materialize
                ),
                "parent",
                "node",
            )
        )
    assert pairs == brute_force.close_pairs(fingerprints, max_distance)


def test_connected_components_of_chain_and_star_graphs(spark, any_layout):
    chain = random.Random(3).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200) if leaf != 150),
    ]
    expected = brute_force.smallest_reachable({*chain, *range(100, 200)}, edges)
    edges_df = create_df(
        spark, "node long, parent long", *((max(edge), min(edge)) for edge in edges)
    )
    with work_tables(spark) as materialize:
        roots = tuples(connected_components(edges_df, materialize))
    assert roots == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_keeps_lowest_id_row_of_each_group_unchanged(spark):
    docs_df = with_conflicting_columns(
        documents(spark, {9: "a b c", 4: "A  B C", 6: generate_prose(1, 30)})
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert tuples(deduped_df, "doc_id", "component_id") == [(4, "mine"), (6, "mine")]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
