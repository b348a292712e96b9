"""Mitigate data skew by splitting a hot key's write history across tasks.

Most merges are aggregations, which combine a hot key's rows before the shuffle. Version checks and
JSON patches, however, must process a document's writes in order. Random salting would lose that
order, so a hot key's history is range-partitioned by ``_seq`` into consecutive *slices*. Each slice
is summarized by its own task, and only the summaries are combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.documents import KEY_COLUMNS
from docsheaf.runtime import shuffle_partitions

# A key is hot if its write count exceeds both this threshold and the average rows per task.
HOT_ROWS_SETTING = "spark.docsheaf.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000

_MAX_SLICES = 20_000


class SlicePlan(NamedTuple):
    """Column expressions that assign writes to slices.

    Attributes:
        is_hot: True for rows with a hot key; None if there are no hot keys.
        slice: 0-based slice index, non-decreasing in ``_seq``; always 0 for non-hot keys.
    """

    is_hot: Column | None
    slice: Column


def plan_slices(writes: DataFrame) -> SlicePlan:
    """Detect hot keys and compute slice boundaries in one pass using fixed-size sketches.

    The sketches affect only how work is distributed, not the results.
    """
    spark = writes.sparkSession
    n_slices = _slice_count(writes)
    key_hash = F.xxhash64(*KEY_COLUMNS)
    top_k = F.call_function(
        "approx_top_k", key_hash, F.lit(n_slices), F.lit(_sketch_size(n_slices))
    )
    n_writes, top_keys, boundaries = writes.agg(
        F.count("*"), top_k, _quantile_boundaries(n_slices)
    ).first()
    threshold = max(
        int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))),
        n_writes / n_slices,
    )
    hot_key_hashes = [
        entry["item"] for entry in top_keys or [] if entry["count"] > threshold
    ]
    if not hot_key_hashes:
        return SlicePlan(None, F.lit(0))
    is_hot = key_hash.isin(hot_key_hashes)
    return SlicePlan(
        is_hot,
        F.when(is_hot, _count_boundaries_below(F.col("_seq"), boundaries)).otherwise(0),
    )


def _slice_count(writes: DataFrame) -> int:
    return max(2, min(shuffle_partitions(writes.sparkSession), _MAX_SLICES))


def _sketch_size(n_slices: int) -> int:
    return max(1_000, 10 * n_slices)


def _quantile_boundaries(n_slices: int) -> Column:
    fractions = _array_literal([f"{i / n_slices}D" for i in range(1, n_slices)])
    return F.percentile_approx("_seq", fractions, _sketch_size(n_slices))


def _count_boundaries_below(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the distinct boundaries less than ``value`` using binary search."""
    boundaries = sorted(set(boundaries))
    boundary_array = _array_literal([f"{boundary}L" for boundary in boundaries])
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def _array_literal(literals: Sequence[str]) -> Column:
    return F.expr(f"array({','.join(literals)})")
