"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsheaf.llm.batches import rebatch_by_group
from docsheaf.llm.frames import Materializer, skew_aware_join

_CHUNK_BYTES = 16 * 2**20


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges point from a ``node`` to a smaller ``parent``. Each iteration contracts the edges
    within a task into stars, then redirects every edge to its grandparent (pointer jumping), so a
    chain converges in a logarithmic number of iterations. Edges are partitioned by their larger
    endpoint, so the centre of a large star does not become a hot key.

    Returns:
        One ``node``, ``parent`` row for each node other than the smallest in its component.
    """
    while True:
        shuffled = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = materialize(
            shuffled.mapInArrow(_contract_edges, "node long, parent long")
        )
        if _is_star_forest(edges):
            return edges
        parents = materialize(
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = skew_aware_join(
            edges, parents, ["parent"], spread="node", how="left"
        ).select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.select(
        "node", F.lit(1).alias("parents"), F.lit(0).alias("has_child")
    ).union(edges.select("parent", F.lit(0), F.lit(1)))
    role_counts = roles.groupBy("node").agg(
        (F.sum("parents") + F.max("has_child")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, ["node"], _CHUNK_BYTES):
        nodes, endpoints = np.unique(
            [col.to_numpy() for col in edges.columns], return_inverse=True
        )
        roots = _find_roots(len(nodes), *endpoints.reshape(2, -1))
        is_child = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[roots[is_child]]}
        )


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
