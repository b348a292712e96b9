"""Score queries against candidates in tiles of bounded size, then merge the per-tile top-k.

Queries and candidates are matched on their ``cells``. Within each cell, candidates are
hash-partitioned into shards and queries into blocks, and each (shard, block) pair forms a tile. A
skewed cell just gets more tiles, so neither side is ever broadcast or collected in a single task.

A vector is shuffled once for each tile it belongs to. Tile size therefore scales with the search,
up to a task's memory limit, and each task scores its tile one stripe of candidates at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from docsheaf.functions.columns import as_schema
from docsheaf.llm.batches import lengths_to_offsets, concat_ranges, run_offsets
from docsheaf.llm.frames import check_at_least, deduplicate_by_key, stored
from docsheaf.runtime import shuffle_partitions

_COMPONENTS_PER_TILE_SIDE = 2**23
_HITS_PER_TILE = 2**21
_TILES_PER_TASK = 4
_STRIPE_ROWS = 2**13
_SCORE_BATCH_SIZE = 2**20
_MERGE_FAN_IN = 32
_DUPLICATE_SALT_BUCKETS = 64

Triples = tuple[np.ndarray, np.ndarray, np.ndarray]


class SimilarityMetric(NamedTuple):
    """A similarity metric and the Spark type of its scores.

    ``best(queries, candidates, n)`` takes two matrices. It returns query indices, candidate indices
    and scores that cover each query's top ``n`` candidates, including ties.
    """

    best: Callable[[np.ndarray, np.ndarray, int], Triples]
    score_type: str
    needs_direction: bool


class Tiling(NamedTuple):
    """Rows per tile side: ``fixed`` if set, otherwise at least ``least``, memory permitting."""

    least: int
    fixed: int | None = None

    def side(self, n_pairs: float, width: int, k: int, n_tasks: int) -> int:
        """Return the largest tile side that fits in memory and gives each task several tiles."""
        if self.fixed is not None:
            check_at_least(1, tile_rows=self.fixed)
            return self.fixed
        parallelism_limit = math.isqrt(int(n_pairs) // (n_tasks * _TILES_PER_TASK))
        hits_per_query = min(k, math.isqrt(_HITS_PER_TILE))
        memory_limit = min(
            _COMPONENTS_PER_TILE_SIDE // width, _HITS_PER_TILE // hits_per_query
        )
        return max(min(max(parallelism_limit, self.least), memory_limit), 1)


def select_valid_vectors(vectors: DataFrame, metric: SimilarityMetric) -> DataFrame:
    """Drop vectors invalid for the metric, then keep the greatest ``embedding`` per ``vec_id``."""
    is_valid = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    if metric.needs_direction:
        is_valid &= F.exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        is_valid
    )
    return deduplicate_by_key(valid_vectors, ["vec_id"], "embedding")


def prune_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Drop most duplicate candidates that cannot appear in any query's top ``k``.

    Identical vectors tie, and ties are broken by the smaller id. Only the ``k + 1`` smallest ids
    of a duplicate group can be returned (one extra because the query may be among them). Keeping
    that many per salt bucket loses no hits and avoids all-pairs comparison within a large group.
    """
    digest = F.xxhash64("embedding")
    if (
        candidates.groupBy(digest)
        .count()
        .where(F.col("count") > _DUPLICATE_SALT_BUCKETS * (k + 1))
        .isEmpty()
    ):
        return candidates
    salt = F.pmod(F.xxhash64(F.lit("copy"), "vec_id"), F.lit(_DUPLICATE_SALT_BUCKETS))
    row_number = F.row_number().over(
        Window.partitionBy(digest, salt, "embedding").orderBy("vec_id")
    )
    ranked = candidates.withColumn("place", row_number)
    return stored(ranked.where(F.col("place") <= k + 1).drop("place"))


def max_dimension(*embeddings: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest vector dimension across the arrays, with a minimum of 1."""
    return max(pc.max(pc.list_value_length(array)).as_py() or 1 for array in embeddings)


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :width]


def select_top_indices(
    scores: np.ndarray, n: int, tolerance: float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of scores at most ``tolerance`` below their row's n-th highest.

    Uses partial selection instead of a full sort.
    """
    nth = max(scores.shape[1] - n, 0)
    return np.nonzero(scores >= np.partition(scores, nth, axis=1)[:, [nth]] - tolerance)


def top_k_within_cells(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    metric: SimilarityMetric,
    tiling: Tiling,
    cells_per_candidate: int = 1,
) -> DataFrame:
    """Return each query's top ``k`` candidates that share a cell with it, excluding self-matches.

    Callers must limit the number of distinct cells, since cell sizes are collected and broadcast.
    """
    check_at_least(1, k=k)
    grid, n_lists = _plan_tile_grid(candidates, queries, k, tiling)

    def assign_tiles(df: DataFrame, hash_col: str, replicate_col: str) -> DataFrame:
        return (
            df.select("vec_id", "embedding", F.explode("cells").alias("cell"))
            .join(F.broadcast(grid), "cell")
            .withColumn(hash_col, F.pmod(F.xxhash64("vec_id"), f"n_{hash_col}s"))
            .withColumn(
                replicate_col,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_col}s") - 1)),
            )
            .select(F.expr("first_shard + shard"), "block", "vec_id", "embedding")
            .toDF("shard", "block", "vec_id", "embedding")
        )

    hits_type = f"array<struct<loss:{metric.score_type},vec_id:long>>"
    schema = as_schema(f"query_id long, shard long, hits {hits_type}")
    empty_table = to_arrow_schema(schema).empty_table()

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _compute_tile_top_k(shard, block, k, metric)
            if len(shard) and len(block)
            else empty_table
        )

    top_hits = (
        assign_tiles(candidates, "shard", "block")
        .groupBy("shard", "block")
        .cogroup(assign_tiles(queries, "block", "shard").groupBy("shard", "block"))
        .applyInArrow(search_tile, schema)
    )
    while n_lists > 1:
        parent_shard = F.expr(f"shard DIV {_MERGE_FAN_IN}").alias("shard")
        top_hits = top_hits.groupBy("query_id", parent_shard).agg(
            _merge_top_hits(k, cells_per_candidate).alias("hits")
        )
        n_lists = -(-n_lists // _MERGE_FAN_IN)
    return top_hits.select(
        "query_id", F.posexplode("hits").alias("position", "hit")
    ).selectExpr("query_id", "position + 1 AS rank", "hit.vec_id", "-hit.loss AS score")


def _plan_tile_grid(
    candidates: DataFrame, queries: DataFrame, k: int, tiling: Tiling
) -> tuple[DataFrame, int]:
    """Return each cell's shard count, block count and first shard id, and the total shard count."""

    def compute_cell_stats(df: DataFrame) -> DataFrame:
        cells = df.select(
            F.explode("cells").alias("cell"), F.size("embedding").alias("width")
        )
        return cells.groupBy("cell").agg(F.count("*"), F.max("width"))

    spark = candidates.sparkSession
    cell_stats = compute_cell_stats(candidates).join(
        compute_cell_stats(queries), "cell"
    )
    sizes = cell_stats.toDF(
        "cell", "n_candidates", "width", "n_queries", "query_width"
    ).toArrow()
    cells, n_candidates, widths, n_queries, query_widths = (
        c.to_numpy() for c in sizes.columns
    )
    width = int(np.maximum(widths, query_widths).max(initial=1))
    tile_rows = tiling.side(
        n_candidates @ n_queries.astype(float), width, k, shuffle_partitions(spark)
    )
    n_shards = -(-n_candidates // tile_rows)
    n_blocks = -(-n_queries // tile_rows)
    offsets = lengths_to_offsets(n_shards)
    grid = {
        "cell": cells,
        "n_shards": n_shards,
        "n_blocks": n_blocks,
        "first_shard": offsets[:-1],
    }
    return spark.createDataFrame(pa.table(grid)), int(offsets[-1])


def _merge_top_hits(k: int, cells_per_candidate: int) -> Column:
    """Merge partial hit lists into a deduplicated top ``k``.

    Hits store the negated score, so an ascending sort ranks them and breaks ties by smaller id.
    """
    sorted_hits = F.sort_array(F.flatten(F.collect_list("hits")))
    return F.slice(
        F.array_distinct(F.slice(sorted_hits, 1, k * cells_per_candidate)), 1, k
    )


def _compute_tile_top_k(
    shard: pa.Table, block: pa.Table, k: int, metric: SimilarityMetric
) -> pa.Table:
    width = max_dimension(shard["embedding"], block["embedding"])
    queries = as_matrix(block["embedding"], width)
    query_ids = block["vec_id"].to_numpy()
    batch_size = max(_SCORE_BATCH_SIZE // min(len(shard), _STRIPE_ROWS), 1)
    top_hits: dict[int, Triples] = {}
    for stripe_start in range(0, len(shard), _STRIPE_ROWS):
        stripe = shard.slice(stripe_start, _STRIPE_ROWS)
        candidates = as_matrix(stripe["embedding"], width)
        ids = stripe["vec_id"].to_numpy()
        for query_start in range(0, len(queries), batch_size):
            rows, columns, scores = metric.best(
                queries[query_start : query_start + batch_size], candidates, k + 1
            )
            batch_hits = (rows + query_start, ids[columns], -scores)
            if query_start in top_hits:
                batch_hits = tuple(
                    map(np.concatenate, zip(top_hits[query_start], batch_hits))
                )
            top_hits[query_start] = _top_k_per_query(batch_hits, query_ids, k)

    rows, ids, losses = map(np.concatenate, zip(*top_hits.values()))
    offsets = np.searchsorted(rows, np.arange(len(queries) + 1)).astype(np.int32)
    hits = pa.StructArray.from_arrays([losses, ids], ["loss", "vec_id"])
    columns = [query_ids, block["shard"], pa.ListArray.from_arrays(offsets, hits)]
    return pa.table(columns, names=["query_id", "shard", "hits"])


def _top_k_per_query(hits: Triples, query_ids: np.ndarray, k: int) -> Triples:
    """Keep the top ``k`` (query row, candidate id, loss) hits per query, excluding self-matches."""
    rows, ids, losses = hits
    order = np.lexsort((ids, losses, rows))
    order = order[(ids != query_ids[rows])[order]]
    order = order[concat_ranges(0, np.diff(run_offsets(rows[order]))) < k]
    return rows[order], ids[order], losses[order]
