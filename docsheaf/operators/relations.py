"""Operators for combining collections. Use Spark directly for plain joins and grouped counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.errors import SettingsError
from docsheaf.functions.columns import column, array_or_empty
from docsheaf.functions.nested import check_compatible_types

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 64

# Upper bound on the average number of rows per task, used to size cogroup shuffles.
TASK_ROWS_SETTING = "spark.docsheaf.bagTaskRows"
DEFAULT_TASK_ROWS = 500_000


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a DataFrame of scalar columns is small enough to broadcast.

    Scans the data, since the optimizer can only estimate its size.
    """
    row_size = (
        F.octet_length(F.concat_ws("", *map(column, df.columns))) + _BYTES_PER_ROW
    )
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Otherwise joins shuffle and split hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by name, including nested fields, and fill missing fields with null."""
    combined_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        check_compatible_types(combined_df.schema, df.schema)
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


def union_collections(
    collections: Mapping[str, DataFrame], name: str = "collection"
) -> DataFrame:
    """Union collections with different schemas, recording each row's source in column ``name``."""
    return union_all(
        [df.withColumn(name, F.lit(label)) for label, df in collections.items()]
    )


def cogroup(
    inputs: Mapping[str, DataFrame], key: str, n_tasks: int | None = None
) -> DataFrame:
    """Return one row per key, including null, with a sorted array of each input's non-key columns.

    Each array is a single value and must fit in one row. If a key may be too large for that, use
    :func:`cogroup_in_pages`. Without ``n_tasks``, the rows are first counted to size the shuffle.
    """
    tagged_df = _tagged_union(inputs, key)
    return (
        tagged_df.repartition(n_tasks or _task_count(tagged_df), key)
        .groupBy(key)
        .agg(*map(_collect_sorted, inputs))
    )


def cogroup_in_pages(
    inputs: Mapping[str, DataFrame], key: str, page_size: int
) -> DataFrame:
    """Like :func:`cogroup`, but split each hot key into rows of about ``page_size`` documents.

    Its documents are hash-partitioned by a zero-based ``page`` to spread them across tasks.
    """
    tagged_df = _tagged_union(inputs, key)
    hot_keys_df = (
        tagged_df.groupBy(column(key).alias("_large_key"))
        .agg(F.ceil(F.count("*") / page_size).alias("_pages"))
        .filter(F.col("_pages") > 1)
    )
    page = F.pmod(F.xxhash64(*inputs), F.coalesce("_pages", F.lit(1)))
    join_condition = column(key).eqNullSafe(F.col("_large_key"))
    paged_df = tagged_df.join(
        broadcast_if_small(hot_keys_df), join_condition, "left"
    ).withColumn("_page", page)
    partitioned_df = paged_df.repartition(_task_count(tagged_df), key, "_page")
    return partitioned_df.groupBy(key, F.col("_page").alias("page")).agg(
        *map(_collect_sorted, inputs)
    )


def nest(parents: DataFrame, children: DataFrame, key: str, name: str) -> DataFrame:
    """Add a sorted, possibly empty array of child rows to each parent. Orphan rows are dropped.

    Both sides are first counted to size the shuffle, so persist them if they are costly to compute.
    """
    n_tasks = _task_count(parents, children)
    parents = parents.repartition(n_tasks, key)
    # Shuffle children once, to their parents' partitions. A hash join drops orphans without a sort.
    children = children.join(
        parents.select(key).distinct().hint("shuffle_hash"), key, "left_semi"
    )
    # Use a sort-merge join: the groups are already partitioned by key, and may be far larger than
    # the optimizer estimates.
    grouped_df = cogroup({name: children}, key, n_tasks).hint("merge")
    return parents.join(grouped_df, key, "left").withColumn(name, array_or_empty(name))


def _task_count(*dfs: DataFrame) -> int:
    """Return a task count that uses every core and scales with row count to limit per-task sorts."""
    spark = dfs[0].sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if rows_per_task < 1:
        raise SettingsError(
            f"{TASK_ROWS_SETTING} must be at least 1, not {rows_per_task}"
        )
    n_rows = sum(df.count() for df in dfs if not df.isStreaming)
    return max(-(-n_rows // rows_per_task), spark.sparkContext.defaultParallelism)


def _tagged_union(inputs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Union the inputs, packing each row's non-key columns into a struct named after its input."""
    return union_all(
        [
            df.select(key, F.struct(*map(column, df.drop(key).columns)).alias(name))
            for name, df in inputs.items()
        ]
    )


def _collect_sorted(name: str) -> Column:
    return F.sort_array(F.collect_list(name)).alias(name)
