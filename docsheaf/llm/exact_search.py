"""Exact top-k vector search using tiled matrix multiplication."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsheaf.llm.vector_tiles import (
    SimilarityMetric,
    Tiling,
    Triples,
    select_top_indices,
    top_k_within_cells,
    select_valid_vectors,
)

_MAX_COMPONENT = 2.0**62
_MAX_SCORE = 2**63 - 1
_MAX_EXACT_DOUBLE_INT = 2**53
_ROUNDING_TOLERANCE = 1e-10
_COMPONENTS_PER_BATCH = 2**20
_MIN_TILE_ROWS = 8192


def integer_inner_product(scale: int = 1024) -> SimilarityMetric:
    """Return an inner product metric that quantizes each component ``x`` to ``floor(scale * x)``.

    Scores are exact if they fit in a long. Quantized components are clipped to +/-2^62 and scores
    to +/-(2^63 - 1).
    """
    limit = _MAX_COMPONENT / scale

    def find_top_k(queries: np.ndarray, candidates: np.ndarray, n: int) -> Triples:
        quantized = (
            np.floor(scale * x.clip(-limit, limit)) for x in (queries, candidates)
        )
        scores = _integer_products(*quantized)
        indices = select_top_indices(scores, n)
        return *indices, scores[indices]

    return SimilarityMetric(find_top_k, "long", needs_direction=False)


def cosine() -> SimilarityMetric:
    """Return a double-precision cosine metric. Zero vectors have no direction and are excluded."""
    return SimilarityMetric(_top_k_by_cosine, "double", needs_direction=True)


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: SimilarityMetric,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query, excluding the query's own id.

    Each tile compares about ``tile_rows`` vectors with as many queries and keeps only the top
    results per query, which are then merged by tree aggregation. By default, tile size scales with
    the input so that each vector is shuffled fewer times. Tile size never affects the result.

    Returns:
        Only ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id.

    In both inputs, rows with a null id, a null vector, or a null or non-finite component are
    dropped. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded. The result is empty if either input is empty.
    """
    candidates, queries = (
        select_valid_vectors(df, metric).withColumn("cells", F.array(F.lit(0)))
        for df in (vectors, queries)
    )
    return top_k_within_cells(
        candidates, queries, k, metric, Tiling(_MIN_TILE_ROWS, tile_rows)
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact search results that were retrieved, or 1 if there are none."""
    keys = ["query_id", "vec_id"]
    joined = exact.select(*keys).join(
        retrieved.select(*keys, F.lit(1).alias("found")), keys, "left"
    )
    n_found, n_exact = joined.agg(F.count("found"), F.count("*")).first()
    return n_found / n_exact if n_exact else 1.0


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    matrix = _rescale_rows(matrix)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _integer_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    products = queries @ candidates.T
    if (
        queries.shape[1] * np.abs(queries).max() * np.abs(candidates).max()
        < _MAX_EXACT_DOUBLE_INT
    ):
        return products.astype(np.int64)
    wrapped = queries.astype(np.int64) @ candidates.astype(np.int64).T
    limits = np.where(products > 0, _MAX_SCORE, -_MAX_SCORE)
    return np.where(
        np.abs(products - wrapped) < 2.0**63, wrapped.clip(-_MAX_SCORE), limits
    )


def _top_k_by_cosine(queries: np.ndarray, candidates: np.ndarray, n: int) -> Triples:
    """Shortlist candidates with a matrix product, then rescore each pair by cosine similarity.

    Matrix product rounding varies between tiles. Rescoring gives equal vectors identical scores.
    """
    rows, columns = select_top_indices(
        normalize_rows(queries) @ normalize_rows(candidates).T, n, _ROUNDING_TOLERANCE
    )
    queries, candidates = _rescale_rows(queries), _rescale_rows(candidates)
    products = np.empty(len(rows))
    batch_size = max(_COMPONENTS_PER_BATCH // queries.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = _rowwise_dot(queries[rows[batch]], candidates[columns[batch]])
    query_norms, candidate_norms = (
        np.sqrt(_rowwise_dot(x, x)) for x in (queries, candidates)
    )
    return rows, columns, products / (query_norms[rows] * candidate_norms[columns])


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing strictly left to right so padding has no effect."""
    return (left * right).cumsum(axis=1)[:, -1]


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to keep its squares within float range."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
