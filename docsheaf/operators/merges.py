"""Merge keyed writes into stored documents as if they were applied sequentially in ``_seq`` order.

Writes are not applied individually. All writes to a document are aggregated into one summary,
mostly before the shuffle, so a hot key with a third of all writes costs no more than any other.
Incoming fields that are missing from the stored documents are added to the schema.

With ``copies``, writes with the same key and ``_seq`` are treated as duplicates of one write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructField, StructType

from docsheaf.documents import (
    HASHED_KEY_COLUMNS,
    KEY_COLUMNS,
    OPTIONAL_METADATA_COLUMNS,
    body_fields,
    with_key_hash,
)
from docsheaf.functions.columns import column
from docsheaf.functions.encoding import LOSSLESS_JSON
from docsheaf.functions.json_trees import apply_patches, squash_patch_runs
from docsheaf.functions.nested import check_compatible_types
from docsheaf.operators.hot_keys import plan_slices
from docsheaf.operators.rejects import filter_accepted
from docsheaf.operators.relations import union_all


def deduplicate_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate writes by document key and ``_seq``."""
    return writes.dropDuplicates(["_seq", *KEY_COLUMNS])


def _with_write_count(writes: DataFrame, copies: bool) -> DataFrame:
    """Add ``_count``, which sums to the number of writes for each document.

    Under last-write-wins, duplicates affect only this count. They are kept, and the counts are
    appended as rows with a null ``_seq``, so the extra shuffle moves only keys and not bodies.
    """
    if not copies:
        return writes.withColumn("_count", F.isnotnull("_seq").cast("int"))
    accepted_df = filter_accepted(writes) if "_reason" in writes.columns else writes
    counts_df = (
        deduplicate_writes(accepted_df)
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("_count"))
    )
    return union_all([writes, counts_df])


def replace_documents(
    stored: DataFrame,
    writes: DataFrame,
    *,
    rank: Column | None = None,
    copies: bool = False,
    skip_unchanged: bool = False,
) -> DataFrame:
    """Upsert writes as whole documents.

    A write without an explicit ``_version`` increments the document's version. Rejected writes
    pass through, each in its own group.

    Args:
        rank: Precedence expression over the stored document and its writes. The highest rank
            wins, and ties keep the stored document. Defaults to last-write-wins.
        skip_unchanged: Keep the existing version if the document's final content is unchanged.
    """
    stored = stored.withColumns(
        {"_is_write": F.lit(False), "_count": F.col("_version")}
    )
    combined_df = union_all(
        [stored, _with_write_count(writes.withColumn("_is_write", F.lit(True)), copies)]
    )
    group_cols = list(HASHED_KEY_COLUMNS)
    if "_reason" in combined_df.columns:
        combined_df = combined_df.withColumn(
            "_apart", F.when(F.isnotnull("_reason"), F.col("_seq"))
        )
        group_cols += ["_apart", "_reason", "_record"]
    content_cols = [
        column(name)
        for name in combined_df.drop(*group_cols, "_is_write", "_count").columns
    ]
    rank = (
        F.struct("_is_write", "_seq")
        if rank is None
        else F.struct(rank, ~F.col("_is_write"))
    )
    top_ranked = F.max_by(
        F.struct(*content_cols), F.when(F.isnotnull("_is_write"), rank)
    )
    aggregates = {"_winner": top_ranked, "_count": F.sum("_count")}
    version = F.col("_count")
    if skip_unchanged:
        aggregates["_stored"] = F.first(
            F.when(~F.col("_is_write"), F.struct(*content_cols)), True
        )
        is_unchanged = _serialize_content("_winner") == _serialize_content("_stored")
        version = F.when(is_unchanged, F.col("_stored._version")).otherwise(version)
    return (
        with_key_hash(combined_df)
        .groupBy(*group_cols)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
        .select(*group_cols, "_winner.*", version.alias("_count"))
        .withColumn("_version", F.coalesce("_version", "_count"))
        .drop("_hash", "_apart", "_count")
    )


def _serialize_content(document_col: str) -> Column:
    """Serialize to JSON with ``_version`` and ``_seq`` zeroed, since Spark cannot compare maps."""
    content = (
        F.col(document_col).withField("_version", F.lit(0)).withField("_seq", F.lit(0))
    )
    return F.to_json(content, LOSSLESS_JSON)


class Update:
    """Builds a partial update from per-document write aggregates and values derived from them."""

    def __init__(
        self,
        stored: DataFrame,
        writes: DataFrame,
        newer_only: bool = False,
        copies: bool = False,
    ):
        self.stored = stored
        self.writes = _with_write_count(writes, copies)
        self._aggregates: list[Column] = []
        self.last_seq = self.aggregate(F.max("_seq"))
        self.applies = self.last_seq.isNotNull()
        if newer_only:
            self.applies &= F.coalesce(self.last_seq > self.old("_seq"), F.lit(True))

    def aggregate(self, agg_expr: Column) -> Column:
        """Register an aggregate over a document's writes and return its result column."""
        name = f"_aggregate{len(self._aggregates)}"
        self._aggregates.append(agg_expr.alias(name))
        return F.col(name)

    def last_value(self, value: Column) -> Column:
        return self.aggregate(F.max_by(value, "_seq"))

    def last_non_null(self, value: Column) -> Column:
        return self.aggregate(F.max_by(value, F.when(value.isNotNull(), F.col("_seq"))))

    def old(self, name: str) -> Column:
        """Return a stored column, or null if it is not in the stored schema."""
        return column(name) if name in self.stored.columns else F.lit(None)

    def result(
        self,
        assignments: Mapping[str, Column],
        upsert: bool,
        extra_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply the column assignments to the documents and update their metadata and version.

        Args:
            extra_df: Additional columns for the documents that have writes, joined by key.
        """
        assignments = dict(assignments)
        for name in OPTIONAL_METADATA_COLUMNS:
            if name in self.writes.columns:
                assignments[name] = F.coalesce(
                    self.last_non_null(F.col(name)), self.old(name)
                )
        version = F.coalesce("_version", F.lit(0)) + self.aggregate(F.sum("_count"))
        if "_version" in self.writes.columns:
            version = F.coalesce(self.last_value(F.col("_version")), version)
        assignments["_version"] = F.when(self.applies, version).otherwise(
            F.col("_version")
        )
        assignments["_seq"] = F.when(self.applies, self.last_seq).otherwise(
            self.old("_seq")
        )
        aggregated_df = (
            with_key_hash(self.writes)
            .groupBy(*HASHED_KEY_COLUMNS)
            .agg(*self._aggregates)
        )
        temp_cols = aggregated_df.drop(*KEY_COLUMNS).columns
        if extra_df is not None:
            aggregated_df = aggregated_df.join(
                with_key_hash(extra_df), HASHED_KEY_COLUMNS
            )
        stored = with_key_hash(self.stored)
        joined_df = stored.join(
            aggregated_df, HASHED_KEY_COLUMNS, "full" if upsert else "left"
        )
        return joined_df.withColumns(assignments).drop(*temp_cols)


def update_documents(
    stored: DataFrame,
    writes: DataFrame,
    *,
    upsert: bool = False,
    skip_nulls: bool = False,
    newer_only: bool = False,
    copies: bool = False,
) -> DataFrame:
    """Merge typed partial updates into the stored documents.

    Fields missing from the writes' schema are preserved. Structs merge field by field; scalars,
    arrays and maps are overwritten. Nulls also overwrite, and a null struct clears all its fields.

    Args:
        upsert: Insert unmatched ids; otherwise writes to them are ignored.
        skip_nulls: Treat null as "not supplied", so each field keeps its latest non-null value.
        newer_only: Update a document only if a write has a higher ``_seq`` than the stored one.
    """
    builder = Update(stored, writes, newer_only, copies)
    return builder.result(
        _merge_fields(builder, body_fields(writes), skip_nulls), upsert
    )


def _merge_fields(
    builder: Update, update_fields: list[StructField], skip_nulls: bool
) -> dict:
    """Return the merge expression for each updated column, keyed by column name."""
    check_compatible_types(builder.stored.schema, StructType(update_fields))

    def merge_value(
        new: Column, new_type: DataType, old: Column, old_type: DataType
    ) -> Column:
        if not isinstance(new_type, StructType):
            if skip_nulls:
                return F.coalesce(builder.last_non_null(new), old)
            return F.when(builder.applies, builder.last_value(new)).otherwise(old)
        if skip_nulls:
            exists = old.isNotNull() | (builder.aggregate(F.count(new)) > 0)
            keep_old_fields = F.lit(True)
        else:
            last_null_seq = builder.aggregate(
                F.max(F.when(new.isNull(), F.col("_seq")))
            )
            is_last_null = last_null_seq.eqNullSafe(builder.last_seq)
            exists = F.when(builder.applies, ~is_last_null).otherwise(old.isNotNull())
            keep_old_fields = ~builder.applies | last_null_seq.isNull()
        old_types = _field_types(old_type)
        fields = {name: F.when(keep_old_fields, old[name]) for name in old_types}
        for name, field_type in _field_types(new_type).items():
            old_value = old[name] if name in old_types else F.lit(None)
            fields[name] = merge_value(
                new[name], field_type, old_value, old_types.get(name, NullType())
            )
        return F.when(
            exists, F.struct(*(value.alias(name) for name, value in fields.items()))
        )

    stored_types = _field_types(builder.stored.schema)
    assignments = {}
    for field in update_fields:
        old, old_type = builder.old(field.name), stored_types.get(
            field.name, NullType()
        )
        assignments[field.name] = merge_value(
            column(field.name), field.dataType, old, old_type
        )
    return assignments


def _field_types(data_type: DataType) -> dict[str, DataType]:
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return {field.name: field.dataType for field in fields}


def patch_documents(
    stored: DataFrame, writes: DataFrame, *, upsert: bool = False, copies: bool = False
) -> DataFrame:
    """Deep-merge the JSON objects in the writes' ``_source`` into the stored JSON.

    Each slice of a document's patches is squashed to at most two patches before being applied to
    the stored document. Documents without patches are neither parsed nor rewritten.
    """
    slice_plan = plan_slices(writes)
    partition_cols = [*HASHED_KEY_COLUMNS, "_slice"]
    squashed_schema = (
        "_index string, _type string, _id string, _slice int, _patches array<string>"
    )
    patches_df = (
        with_key_hash(deduplicate_writes(writes) if copies else writes)
        .withColumn("_slice", slice_plan.slice)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "_seq")
        .select(*KEY_COLUMNS, "_slice", "_source")
        .mapInArrow(squash_patch_runs, squashed_schema)
    )
    if slice_plan.is_hot is not None:
        slices = F.sort_array(F.collect_list(F.struct("_slice", "_patches")))
        patches_df = patches_df.groupBy(*KEY_COLUMNS).agg(
            F.flatten(slices["_patches"]).alias("_patches")
        )
    builder = Update(stored, writes, copies=copies)
    assignments = _merge_fields(
        builder, body_fields(writes.drop("_source")), skip_nulls=False
    )
    return with_patches_applied(
        builder.result(assignments, upsert, patches_df.drop("_slice"))
    )


def with_patches_applied(documents: DataFrame) -> DataFrame:
    """Merge the ``_patches`` array into ``_source`` for rows where ``_patches`` is not null."""
    source = (
        F.col("_source")
        if "_source" in documents.columns
        else F.lit(None).cast("string")
    )
    patched = apply_patches(F.when(F.isnotnull("_patches"), source), F.col("_patches"))
    return documents.withColumn("_source", F.coalesce(patched, source)).drop("_patches")
