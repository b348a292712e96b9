"""Mapping inference: discover the fields and types of schemaless documents.

Each document is reduced to its paths and kinds on the map side, then partially aggregated.
Shuffles therefore move about one row per path and task, and never a full document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.functions.columns import any_of, array_or_empty
from docsheaf.functions.json_trees import document_fields
from docsheaf.operators.hits import prune_indices

_TEXT_KINDS = [
    "string",
    "date",
    "long_text",
    "double_text",
    "boolean_text",
    "blank_text",
]
_NUMBER_KINDS = ["long", "double", "long_text", "double_text"]

# The value kinds that are compatible with each mapped type.
ACCEPTED_KINDS = {
    "object": ["object"],
    "string": ["boolean", "long", "double", *_TEXT_KINDS],
    "boolean": ["boolean", "boolean_text"],
    "long": _NUMBER_KINDS,
    "double": _NUMBER_KINDS,
    "date": ["date", "long"],
}


def infer_mapping(
    documents: DataFrame, by: Sequence[str] = ("_index", "_type")
) -> DataFrame:
    """Return each observed ``path`` and ``kind`` with ``n_values``, ``n_docs`` and ``array_depth``."""
    return (
        documents.select(*by, F.inline(document_fields(F.col("_source"))))
        .filter(F.col("kind").isNotNull())
        .groupBy(*by, "path", "kind")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.count("*").alias("n_docs"),
            F.max("array_depth").alias("array_depth"),
        )
    )


def mapping_conflicts(documents: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the paths with conflicting value ``kinds`` across the ``indices`` of an ``alias``.

    Documents are aggregated per index first, so an index with many aliases is read only once.
    """
    alias_indices_df = aliases.select("alias", "_index").distinct()
    typed_fields = F.filter(
        document_fields(F.col("_source")), lambda field: field.kind.isNotNull()
    )
    fields_df = prune_indices(documents, aliases).select(
        "_index", typed_fields.alias("found")
    )

    def build_occurrence(path: Column, kind: Column) -> Column:
        return F.struct(path.alias("path"), kind.cast("string").alias("kind"))

    # A document can have several kinds at one path, so add a null-kind row to count it only once.
    occurrences = F.concat(
        F.transform("found", lambda field: build_occurrence(field.path, field.kind)),
        F.transform(
            F.array_distinct("found.path"),
            lambda path: build_occurrence(path, F.lit(None)),
        ),
    )
    index_counts_df = (
        fields_df.select("_index", F.inline(occurrences))
        .groupBy("_index", "path", "kind")
        .count()
    )
    return (
        index_counts_df.join(alias_indices_df, "_index")
        .groupBy("alias", "path")
        .agg(
            F.sort_array(F.collect_set("kind")).alias("kinds"),
            F.sort_array(F.collect_set("_index")).alias("indices"),
            F.sum(F.when(F.isnull("kind"), F.col("count"))).alias("n_docs"),
        )
        .filter(F.array_size("kinds") > 1)
    )


def with_fields(documents: DataFrame) -> DataFrame:
    """Add ``_fields``, used by :func:`infer_first_value_mapping` and :func:`with_type_mismatches`."""
    return documents.withColumn(
        "_fields", document_fields(F.col("_source"), text_forms=True)
    )


def infer_first_value_mapping(
    documents: DataFrame, order_col: str, existing_mapping: DataFrame | None = None
) -> DataFrame:
    """Infer a mapping in which the first value at each ``path`` determines its ``type``.

    ``kinds`` lists all value kinds observed at the path.

    Args:
        documents: The result of :func:`with_fields`.
        existing_mapping: The mapping from previous loads, whose types take precedence.
    """
    fields_df = documents.select(
        order_col, F.posexplode_outer("_fields").alias("position", "field")
    )
    first_kind = F.min_by("kind", F.struct("first_seen", "position"))
    mapping = (
        fields_df.filter(F.isnotnull("field.kind"))
        .groupBy("field.path", "field.kind")
        .agg(
            F.min(order_col).alias("first_seen"),
            F.min_by("position", order_col).alias("position"),
        )
        .groupBy("path")
        .agg(
            F.when(first_kind.endswith("_text"), "string")
            .otherwise(first_kind)
            .alias("type"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
    )
    if existing_mapping is None:
        return mapping
    existing_types_df = existing_mapping.select(
        "path", F.col("type").alias("earlier_type")
    )
    return mapping.join(existing_types_df, "path", "full").select(
        "path",
        F.coalesce("earlier_type", "type").alias("type"),
        array_or_empty("kinds").alias("kinds"),
    )


def with_type_mismatches(
    documents: DataFrame, mapping: DataFrame, key: str
) -> DataFrame:
    """Replace ``_fields`` with ``misfits``, the sorted paths whose values violate the mapped type.

    ``misfits`` is null for rows that are not JSON objects. Mismatches are computed from paths and
    kinds alone and joined back on the unique column ``key``, so ``documents`` is read twice and
    should be cached.
    """
    kind, mapped_type = F.col("kind"), F.col("type")
    is_compatible = any_of(
        (mapped_type == name) & kind.isin(kinds)
        for name, kinds in ACCEPTED_KINDS.items()
    )
    conflicts_df = (
        mapping.withColumn("kind", F.explode("kinds"))
        .filter(~is_compatible)
        .select("path", "kind")
    )
    mismatches_df = (
        documents.select(key, F.inline("_fields"))
        .join(conflicts_df, ["path", "kind"], "left_semi")
        .groupBy(key)
        .agg(F.sort_array(F.collect_set("path")).alias("misfits"))
    )
    return (
        documents.withColumn("_fields", F.isnotnull("_fields"))
        .join(mismatches_df, key, "left")
        .withColumn("misfits", F.when(F.col("_fields"), array_or_empty("misfits")))
        .drop("_fields")
    )
