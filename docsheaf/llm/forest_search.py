"""Approximate nearest neighbour search by cosine similarity, using a random projection forest.

Trees are built from a bounded sample, and every vector is then assigned to one leaf per tree. A
query traverses all trees with a shared priority queue, always visiting the closest unexplored
branch next. A shuffle co-locates queries with the vectors in their leaves for exact reranking.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.llm.exact_search import cosine, normalize_rows, exact_top_k
from docsheaf.llm.frames import bounded_sample, check_at_least, stored
from docsheaf.llm.vector_tiles import (
    Tiling,
    as_matrix,
    prune_duplicate_candidates,
    top_k_within_cells,
    select_valid_vectors,
    max_dimension,
)

_SAMPLE_ROWS_PER_LEAF = 4
_MIN_TILE_ROWS = 1024
_LEAF_LIST_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth. Node ``n`` has children ``2n`` and ``2n + 1``.

    Attributes:
        normals: Unit normal of the splitting hyperplane, per tree and internal node.
        offsets: Offset of the hyperplane along its normal, per tree and internal node.
        leaf_rows: Minimum number of vectors per leaf.
    """

    normals: np.ndarray
    offsets: np.ndarray
    leaf_rows: int

    @classmethod
    def grow(cls, points: np.ndarray, n_trees: int, depth: int, seed: int) -> Forest:
        """Split each node at the median projection onto the line through two of its points."""
        rng = np.random.default_rng(seed)
        normals = np.zeros((n_trees, 2**depth, points.shape[1]), np.float32)
        offsets = np.zeros((n_trees, 2**depth))
        for tree in range(n_trees):
            members = {1: points}
            for node in range(1, 2**depth):
                node_points = members.pop(node)
                pivots = node_points[rng.choice(len(node_points), 2, replace=False)]
                normals[tree, node] = normalize_rows(np.diff(pivots, axis=0))[0]
                projections = node_points @ normals[tree, node]
                left, right = np.array_split(np.argsort(projections), 2)
                offsets[tree, node] = (
                    projections[left[-1]] + projections[right[0]]
                ) / 2
                members[2 * node], members[2 * node + 1] = (
                    node_points[left],
                    node_points[right],
                )
        return cls(normals, offsets, max(len(points) >> depth, 1))

    def points(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return normalize_rows(as_matrix(embeddings, self.normals.shape[2]))

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id in every tree. Leaf ids are unique across the forest."""
        n_trees, n_leaves = self.offsets.shape
        leaves = np.empty((len(points), n_trees), np.int32)
        for tree in range(n_trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                projections = np.einsum("ij,ij->i", points, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaves[:, tree] = (tree - 1) * n_leaves + nodes
        return leaves

    def nearest_leaves(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the total squared distance to the hyperplanes crossed."""
        n_trees, n_leaves = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(
                    self.normals[tree, node] @ point - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node


@dataclass(frozen=True)
class ForestIndex:
    """A broadcast forest and a materialized table of vectors with their leaf ids (``cells``).

    For both vectors and queries, rows with a null id, a null or zero vector, or a null or
    non-finite component are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded. Other columns are ignored.
    """

    trees: Broadcast
    vectors: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_trees: int = 4,
        sample_rows: int = 32_768,
        seed: int = 0,
    ) -> ForestIndex:
        """Build the trees from at most ``sample_rows`` vectors, then assign all vectors to leaves.

        The number of leaves per tree is roughly the square root of the vector count, capped at a
        quarter of ``sample_rows``. This cap also bounds the size of the forest.
        """
        check_at_least(1, n_trees=n_trees, sample_rows=sample_rows)
        vectors = select_valid_vectors(vectors, cosine())
        sample = bounded_sample(vectors, ["vec_id"], sample_rows).toArrow()["embedding"]
        points = np.unique(
            normalize_rows(as_matrix(sample, max_dimension(sample))), axis=0
        )
        n_leaves = min(
            math.isqrt(vectors.count()), len(points) // _SAMPLE_ROWS_PER_LEAF
        )
        driver_forest = Forest.grow(
            points, n_trees, max(n_leaves.bit_length() - 1, 0), seed
        )
        trees = vectors.sparkSession.sparkContext.broadcast(vars(driver_forest))

        @F.arrow_udf("array<int>")
        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            forest = Forest(**trees.value)
            leaves = forest.home_leaves(forest.points(embeddings))
            return pa.FixedSizeListArray.from_arrays(leaves.ravel(), n_trees).cast(
                _LEAF_LIST_TYPE
            )

        return cls(
            trees, stored(vectors.withColumn("cells", assign_leaves("embedding")))
        )

    def save(self, path: object) -> None:
        """Write the index to a new directory as the Parquet tables ``vectors`` and ``trees``."""
        forest = Forest(**self.trees.value)
        columns = {
            "normals": list(map(list, forest.normals)),
            "offsets": list(forest.offsets),
        }
        trees = pa.table({"tree": range(len(forest.offsets)), **columns})
        self.vectors.write.parquet(f"{path}/vectors")
        trees_df = self.vectors.sparkSession.createDataFrame(trees)
        trees_df.withColumn("leaf_rows", F.lit(forest.leaf_rows)).write.parquet(
            f"{path}/trees"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: object) -> ForestIndex:
        """Load an index written by :meth:`save`."""
        trees = (
            spark.read.parquet(f"{path}/trees").toArrow().sort_by("tree").to_pydict()
        )
        normals = np.array(trees["normals"], np.float32)
        offsets = np.array(trees["offsets"])
        forest = vars(Forest(normals, offsets, trees["leaf_rows"][0]))
        return cls(
            spark.sparkContext.broadcast(forest), spark.read.parquet(f"{path}/vectors")
        )

    def leaves_needed(
        self, k: int, target_recall: float = 0.98, n_queries: int = 256
    ) -> int:
        """Estimate how many leaves a top-``k`` search must probe to reach ``target_recall``.

        Ground truth comes from a brute-force search for ``n_queries`` of the indexed vectors.
        Clustered vectors need only a few leaves; unstructured vectors need many.
        """
        sample = bounded_sample(self.vectors, ["vec_id"], n_queries).toArrow()
        queries = self.vectors.sparkSession.createDataFrame(sample, self.vectors.schema)
        exact = F.broadcast(exact_top_k(self.vectors, queries, k, cosine()))
        cells = (
            self.vectors.join(exact, "vec_id")
            .groupBy("query_id")
            .agg(F.collect_list("cells"))
        )

        forest = Forest(**self.trees.value)
        probe_counts = [1]
        points = dict(
            zip(sample["vec_id"].to_pylist(), forest.points(sample["embedding"]))
        )
        for query_id, neighbour_leaves in cells.collect():
            missing = list(map(set, neighbour_leaves))
            for n_probes, leaf in enumerate(forest.nearest_leaves(points[query_id]), 1):
                probe_counts += [n_probes for leaf_ids in missing if leaf in leaf_ids]
                if not (
                    missing := [
                        leaf_ids for leaf_ids in missing if leaf not in leaf_ids
                    ]
                ):
                    break
        return int(np.quantile(probe_counts, target_recall, method="higher"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        leaves: int | None = None,
        tile_rows: int | None = None,
    ) -> DataFrame:
        """Return each query's ``k`` nearest vectors in the probed leaves, excluding its own id.

        ``leaves`` is the number of leaves to probe. It defaults to :meth:`leaves_needed` and is
        increased to guarantee ``k`` neighbours if that many exist. Every vector in those leaves is
        scored, except duplicates that would lose every tie-break. A leaf with more than
        ``tile_rows`` vectors or queries is split across tasks; by default that limit scales with
        the input.

        Returns:
            ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (exact cosine similarity).
            Ties go to the smaller id. The result is empty if there are no vectors or no queries.
        """
        trees = self.trees
        driver_forest = Forest(**self.trees.value)
        n_trees = len(driver_forest.offsets)
        min_probes = n_trees * math.ceil((k + 1) / driver_forest.leaf_rows)
        n_probes = min(
            max(leaves or self.leaves_needed(k), min_probes), driver_forest.offsets.size
        )

        @F.arrow_udf("array<int>")
        def find_nearest_leaves(embeddings: pa.Array) -> pa.Array:
            forest = Forest(**trees.value)
            leaf_iters = map(forest.nearest_leaves, forest.points(embeddings))
            return pa.array(
                [np.fromiter(it, np.int32, n_probes) for it in leaf_iters],
                _LEAF_LIST_TYPE,
            )

        probes = select_valid_vectors(queries, cosine()).withColumn(
            "cells", find_nearest_leaves("embedding")
        )
        candidates = prune_duplicate_candidates(self.vectors, k)
        tiling = Tiling(_MIN_TILE_ROWS, tile_rows)
        return top_k_within_cells(
            candidates, stored(probes), k, cosine(), tiling, n_trees
        )
