"""Concurrency and existence checks that validate writes as if applied serially in ``_seq`` order.

A guard rejects writes that fail its check and adds ``_found_version``, the document's version at
the time of each write. To compute it, the stored version is prepended to the document's writes as
a *seed* row and the history is scanned in order. The history of a hot key is split into slices,
each seeded from summaries of the preceding slices.

With ``copies``, writes are deduplicated by key and ``_seq``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docsheaf.documents import HASHED_KEY_COLUMNS, KEY_COLUMNS, with_key_hash
from docsheaf.errors import check_choice
from docsheaf.functions.columns import column_or_default
from docsheaf.operators.hot_keys import plan_slices
from docsheaf.operators.merges import deduplicate_writes
from docsheaf.operators.rejects import reject

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERSION_TYPES = ("internal", "external", "external_gt", "external_gte", "force")

Scan = Callable[[DataFrame, list[str]], DataFrame]
Summarize = Callable[[DataFrame], DataFrame]


def check_versions(
    stored_df: DataFrame, writes: DataFrame, version_type: str, *, copies: bool = False
) -> DataFrame:
    """Validate each write's ``_version`` against the document's version at the time of the write.

    ``external`` and ``external_gt`` require a higher version, ``external_gte`` an equal or higher
    one, and ``force`` accepts any; the document then takes the write's version. ``internal``
    requires an exact match with an existing document's version and increments it by 1.
    """
    check_choice("version type", version_type, VERSION_TYPES)
    version = F.col("_version")
    found_version = F.col("_found_version")
    if version_type == "force":
        return reject(
            deduplicate_writes(writes) if copies else writes, F.lit(None).cast("string")
        )
    if version_type == "internal":
        versioned_df = _with_found_versions(
            stored_df, writes, copies, _scan_increments, _summarize_increments
        )
        reason = F.when(found_version.isNull(), "missing_document").when(
            version != found_version, "conflict"
        )
        next_version = F.when(version == found_version, version + 1).otherwise(version)
        return reject(versioned_df, reason).withColumn("_version", next_version)
    versioned_df = _with_found_versions(
        stored_df, writes, copies, _scan_max_version, _summarize_max_version
    )
    is_stale = (
        version < found_version
        if version_type == "external_gte"
        else version <= found_version
    )
    return reject(versioned_df, F.when(is_stale, "conflict"))


def check_create_conflicts(
    stored_df: DataFrame, writes: DataFrame, *, copies: bool = False
) -> DataFrame:
    """Accept the first write to each new id and reject all other writes as conflicts."""
    writes = writes.withColumn(
        "_version", column_or_default(writes, "_version", F.lit(1).cast("long"))
    )
    versioned_df = _with_found_versions(
        stored_df, writes, copies, _scan_first_version, _summarize_first_version
    )
    return reject(versioned_df, F.when(F.col("_found_version").isNotNull(), "conflict"))


def split_by_existence(
    stored_df: DataFrame, writes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split writes into those matching a stored id and those rejected as ``missing_document``.

    Writes to hot keys are not shuffled. There is at most one hot key per shuffle partition, so
    the stored hot keys are small enough to broadcast.
    """
    stored_keys_df = stored_df.select(*KEY_COLUMNS)
    is_hot = plan_slices(writes).is_hot

    def join_stored_keys(how: str) -> DataFrame:
        if is_hot is None:
            return writes.join(stored_keys_df, KEY_COLUMNS, how)
        hot_df = writes.filter(is_hot).join(
            F.broadcast(stored_keys_df.filter(is_hot).distinct()), KEY_COLUMNS, how
        )
        return (
            writes.filter(~is_hot)
            .join(stored_keys_df, KEY_COLUMNS, how)
            .unionByName(hot_df)
        )

    return join_stored_keys("left_semi"), reject(
        join_stored_keys("left_anti"), F.lit("missing_document")
    )


def _with_found_versions(
    stored_df: DataFrame,
    writes: DataFrame,
    copies: bool,
    scan: Scan,
    summarize: Summarize,
) -> DataFrame:
    """Add ``_found_version`` to each write. Seed rows have a null ``_seq``, so they sort first."""
    slice_plan = plan_slices(writes)
    sliced_df = writes.withColumn("_slice", slice_plan.slice)
    seeds_df = stored_df.select(*KEY_COLUMNS, F.lit(0).alias("_slice"), "_version")
    if slice_plan.is_hot is not None:
        hot_df = sliced_df.filter(slice_plan.is_hot)
        if copies:
            # Deduplicate first: all duplicates of a write land in one slice, however many there are.
            hot_df = deduplicate_writes(hot_df)
            sliced_df = sliced_df.filter(~slice_plan.is_hot).unionByName(hot_df)
        summaries_df = summarize(hot_df).unionByName(
            seeds_df.filter(slice_plan.is_hot), allowMissingColumns=True
        )
        seeds_df = seeds_df.unionByName(
            scan(summaries_df, KEY_COLUMNS)
            .filter(F.col("_slice") > 0)
            .groupBy(*KEY_COLUMNS, "_slice")
            .agg(F.min("_found_version").alias("_version"))
        )
    partition_cols = [*HASHED_KEY_COLUMNS, "_slice"]
    seeded_df = with_key_hash(sliced_df.unionByName(seeds_df, allowMissingColumns=True))
    is_write = F.isnotnull("_seq")
    if copies:
        is_write &= ~F.col("_seq").eqNullSafe(
            F.lag("_seq").over(_ordered_window(partition_cols))
        )
    scanned_df = scan(seeded_df.withColumn("_is_write", is_write), partition_cols)
    return scanned_df.filter("_is_write").drop("_hash", "_slice", "_is_write")


def _ordered_window(history: list[str]) -> WindowSpec:
    order_cols = [name for name in ("_slice", "_seq") if name not in history]
    return Window.partitionBy(*history).orderBy(*order_cols)


def _preceding_window(history: list[str]) -> WindowSpec:
    return _ordered_window(history).rowsBetween(Window.unboundedPreceding, -1)


def _scan_first_version(rows: DataFrame, history: list[str]) -> DataFrame:
    """Set ``_found_version`` to the earliest preceding version, as all later writes are rejected."""
    first_version = F.first("_version", ignorenulls=True)
    return rows.withColumn(
        "_found_version", first_version.over(_preceding_window(history))
    )


def _summarize_first_version(writes: DataFrame) -> DataFrame:
    return writes.groupBy(*KEY_COLUMNS, "_slice").agg(
        F.min_by("_version", "_seq").alias("_version"), F.min("_seq").alias("_seq")
    )


def _scan_max_version(rows: DataFrame, history: list[str]) -> DataFrame:
    """Set ``_found_version`` to the maximum preceding version.

    A rejected version never exceeds the current one, so the running maximum is the current version.
    """
    return rows.withColumn(
        "_found_version", F.max("_version").over(_preceding_window(history))
    )


def _summarize_max_version(writes: DataFrame) -> DataFrame:
    return writes.groupBy(*KEY_COLUMNS, "_slice").agg(
        F.max("_version").alias("_version"), F.min("_seq").alias("_seq")
    )


def _scan_increments(rows: DataFrame, history: list[str]) -> DataFrame:
    """Compute ``_found_version`` for internal versioning by applying version steps in order.

    Each row is a step that advances a version in [``_version``, ``_through``] to ``_through`` + 1.
    For a single write the bounds are equal. Whether a step applies depends on all preceding steps,
    which no window function can express, so the sorted steps stream through an Arrow UDF. Document
    bodies stay in the JVM.
    """
    upper_bound = F.col("_through" if "_through" in rows.columns else "_version")
    step = F.struct(
        (F.row_number().over(_ordered_window(history)) == 1).alias("is_first"),
        F.isnotnull("_seq").alias("is_step"),
        F.col("_version"),
        upper_bound.alias("through"),
    )
    sort_cols = dict.fromkeys([*history, "_slice", "_seq"])
    # Mark the UDF nondeterministic so the optimizer keeps it directly after the sort it relies on.
    apply_steps_udf = F.arrow_udf(_apply_version_steps, "long").asNondeterministic()
    return (
        rows.filter(F.isnotnull("_version"))
        .withColumn("_step", step)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_found_version", apply_steps_udf("_step"))
        .drop("_step")
    )


def _apply_version_steps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    current_version = None
    for steps in batches:
        found_versions = []
        fields = [field.to_numpy(zero_copy_only=False) for field in steps.flatten()]
        for is_first, is_step, version, upper_bound in zip(
            *(field.tolist() for field in fields)
        ):
            if is_first:
                current_version = None if is_step else version
            found_versions.append(current_version)
            if (
                is_step
                and current_version is not None
                and version <= current_version <= upper_bound
            ):
                current_version = upper_bound + 1
        yield pa.array(found_versions, pa.int64())


def _summarize_increments(writes: DataFrame) -> DataFrame:
    """Reduce each slice to version steps that are equivalent for any starting version.

    Starting versions with the same outcome form a contiguous range, so a slice of successful writes
    becomes one step. Steps are sorted by descending version so that at most one per slice applies.
    """
    group_cols = [*KEY_COLUMNS, "_slice"]
    versions_df = writes.select(*group_cols, "_version", "_seq")
    schema = versions_df.withColumnRenamed("_seq", "_through").schema.toNullable()
    return (
        versions_df.groupBy(*group_cols)
        .applyInArrow(_last_accepted_versions, schema)
        .groupBy(*group_cols, "_through")
        .agg(F.min("_version").alias("_version"))
        .withColumn("_seq", F.bitwise_not("_through"))
    )


def _last_accepted_versions(writes: pa.Table) -> pa.Table:
    """Map each version in a slice to the last version accepted when starting from it."""
    last_accepted: dict[int, int] = {}
    for version in writes.sort_by([("_seq", "descending")])["_version"].to_pylist():
        last_accepted[version] = last_accepted.get(version + 1, version)
    return (
        writes.drop_columns(["_version", "_seq"])
        .slice(0, len(last_accepted))
        .append_column("_version", pa.array(last_accepted.keys(), pa.int64()))
        .append_column("_through", pa.array(last_accepted.values(), pa.int64()))
    )
