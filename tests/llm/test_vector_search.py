"""Test exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from docsheaf.llm.exact_search import cosine, exact_top_k, integer_inner_product, recall
from docsheaf.llm.forest_search import ForestIndex
from docsheaf.llm.vector_tiles import Tiling, prune_duplicate_candidates
from tests.helpers import create_df, tuples
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTOR_ROWS = [
    (-10, None),
    (-20, [1.0, None]),
    (-30, [math.nan]),
    (-40, [-math.inf]),
    (None, [1.0]),
]


def build_dirty_vectors_df(spark, vectors):
    rows = list(vectors.items())
    return with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, *rows, *rows[::3], *INVALID_VECTOR_ROWS)
    )


def assert_same_hits(actual, expected):
    actual = sorted(tuples(actual))
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-14
    )


@pytest.mark.parametrize("tile_rows", [3, 1_000])
def test_top_k_is_exact_for_any_tile_size_and_breaks_ties_by_lowest_id(
    spark, tile_rows
):
    quantized_points = np.random.default_rng(0).integers(-2, 3, (120, 3)) / 1_000
    vectors = dict(
        enumerate([[], [0.0] * 3, [0.5], [1.0] * 5, *quantized_points.tolist()])
    )
    vectors_df = build_dirty_vectors_df(spark, vectors)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    hits_df = exact_top_k(vectors_df, queries_df, 7, integer_inner_product(), tile_rows)
    expected = brute_force.top_k(
        vectors, range(0, 124, 10), 7, brute_force.integer_product
    )
    assert sorted(tuples(hits_df)) == expected


def test_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(spark):
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        (0, [2e6, 1 / 1024]),
        (1, [2e6, 3 / 1024]),
        (2, [-1e300, 0.0]),
    )
    hits_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id = 0"), 10, integer_inner_product()
    )
    assert sorted(tuples(hits_df)) == [
        (0, 1, 1, 2_048_000_000**2 + 3),
        (0, 2, 2, 1 - 2**63),
    ]


def test_forest_ranks_duplicates_by_id_and_is_exhaustive_on_small_tables(spark):
    points = np.random.default_rng(1).normal(size=(30, 4)).tolist()
    vectors = dict(enumerate([*points, *[points[0]] * 40, [1e200, 1e200], [1e-200]]))
    vectors_df = build_dirty_vectors_df(spark, vectors | {500: [0.0, 0.0], 510: []})
    index = ForestIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 500 = 0")
    for k in (5, 100):
        expected = brute_force.top_k(vectors, [0], k, brute_force.cosine)
        assert_same_hits(index.search(queries_df, k, leaves=1, tile_rows=8), expected)


@pytest.mark.parametrize("spread, most_leaves", [(0.05, 0.1), (100, 0.6)])
def test_recall_meets_target_and_clustered_vectors_need_few_leaves(
    spark, spread, most_leaves
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 24)).repeat(50, axis=0)
    points += spread * rng.normal(size=(3_000, 24))
    vectors_df = create_df(spark, VECTOR_SCHEMA, *enumerate(points.tolist()))
    index = ForestIndex.build(vectors_df, sample_rows=1_000)
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    n_leaves = index.leaves_needed(5)
    assert index.vectors.count() == 3_000
    assert n_leaves <= most_leaves * index.trees.value["offsets"].size
    assert (
        recall(
            index.search(queries_df, 5, n_leaves),
            exact_top_k(vectors_df, queries_df, 5, cosine()),
        )
        > 0.95
    )


def test_reloaded_index_returns_same_neighbours(spark, tmp_path):
    points = np.random.default_rng(3).normal(size=(200, 6))
    vectors_df = create_df(spark, VECTOR_SCHEMA, *enumerate(points.tolist()))
    index = ForestIndex.build(vectors_df)
    index.save(tmp_path / "index")
    loaded_index = ForestIndex.load(spark, tmp_path / "index")
    assert tuples(loaded_index.search(vectors_df, 3, leaves=4)) == tuples(
        index.search(vectors_df, 3, leaves=4)
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTOR_ROWS, [(1, [1.0])]])
def test_returns_no_rows_with_fewer_than_two_valid_vectors(spark, rows):
    vectors_df = create_df(spark, VECTOR_SCHEMA, *rows)
    assert exact_top_k(vectors_df, vectors_df, 3, integer_inner_product()).count() == 0
    assert ForestIndex.build(vectors_df).search(vectors_df, 3).count() == 0


def test_pruning_large_duplicate_group_preserves_all_hits(spark):
    embedding_expr = (
        "if(id % 3 = 0, array(1D, 2D, 3D), array(sin(id), cos(id), 0D)) AS embedding"
    )
    vectors_df = spark.range(3_000).selectExpr("id AS vec_id", embedding_expr)
    assert 2_000 < prune_duplicate_candidates(vectors_df, 2).count() <= 2_000 + 64 * 3
    queries_df = vectors_df.filter("vec_id % 50 = 0 OR vec_id < 10")
    hits_df = ForestIndex.build(vectors_df).search(queries_df, k=2, leaves=10_000)
    assert tuples(hits_df) == tuples(exact_top_k(vectors_df, queries_df, 2, cosine()))


def test_tile_size_scales_with_pair_count_up_to_memory_limit():
    tile_side = Tiling(least=1_024).side
    assert tile_side(n_pairs=1e6, width=64, k=10, n_tasks=100) == 1_024
    assert tile_side(n_pairs=1e12, width=64, k=10, n_tasks=100) == 50_000
    assert tile_side(n_pairs=1e20, width=64, k=10, n_tasks=100) == 131_072
    assert tile_side(n_pairs=1e20, width=16_384, k=10, n_tasks=100) == 512
    assert tile_side(n_pairs=1e20, width=64, k=512, n_tasks=100) == 4_096


def test_top_k_and_tie_breaking_are_preserved_across_tile_stripes(spark):
    points = np.random.default_rng(4).integers(-3, 4, (20_000, 4))
    vectors_df = create_df(spark, VECTOR_SCHEMA, *enumerate((points / 1024).tolist()))
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    expected = []
    for query_id in range(0, len(points), 100):
        scores = points @ points[query_id]
        top_ids = [
            int(n) for n in np.argsort(-scores, kind="stable")[:11] if n != query_id
        ][:10]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    hits_df = exact_top_k(
        vectors_df, queries_df, 10, integer_inner_product(), tile_rows=len(points)
    )
    assert sorted(tuples(hits_df)) == expected
