"""Filter, limit and format the documents returned by a read."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsheaf.documents import KEY_COLUMNS, body_fields, reserved_columns
from docsheaf.errors import MissingResourceError
from docsheaf.functions.columns import any_of
from docsheaf.functions.encoding import Encoding
from docsheaf.functions.json_trees import drop_member_lossless
from docsheaf.functions.json_values import parse_objects
from docsheaf.functions.text import to_single_line
from docsheaf.operators.relations import fits_broadcast
from docsheaf.resources import Resource, ResourcePattern
from docsheaf.runtime import shuffle_partitions

# Characters that are valid in JSON strings but that some readers treat as line delimiters.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
_MAX_LISTED_INDICES = 1_000


def filter_by_pattern(documents: DataFrame, pattern: str) -> DataFrame:
    """Return each document matching a read pattern, such as ``media-*/book,game``, exactly once."""
    return documents.filter(ResourcePattern.parse(pattern).condition())


def expand_aliases(documents: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per document for each ``alias`` that includes its ``_index``."""
    mappings = aliases.select("alias", "_index")
    deduplicated = mappings.distinct()
    return documents.join(
        F.broadcast(deduplicated) if fits_broadcast(mappings) else deduplicated,
        "_index",
    )


def prune_indices(documents: DataFrame, requested: DataFrame) -> DataFrame:
    """Prune the scan to the ``requested`` indices, unless there are too many for an IN filter."""
    indices = (
        requested.select("_index")
        .distinct()
        .orderBy("_index")
        .take(_MAX_LISTED_INDICES + 1)
    )
    if len(indices) > _MAX_LISTED_INDICES:
        return documents
    return documents.filter(F.col("_index").isin([name for (name,) in indices]))


def resource_counts(
    documents: DataFrame,
    resources: Iterable[str | Resource],
    query: Column,
    missing_as_empty: bool = False,
) -> DataFrame:
    """Count the documents and query matches for each resource.

    ``found`` means the resource has documents, and ``is_empty`` means none match the query.
    A resource with no documents raises an error unless ``missing_as_empty`` is set.
    """
    resources = [Resource.parse(resource) for resource in resources]
    aggregations = [
        F.struct(
            F.lit(str(resource)).alias("resource"),
            F.count_if(resource.condition()).alias("n_docs"),
            F.count_if(resource.condition() & query).alias("n_matching"),
        )
        for resource in resources
    ]
    counts = (
        documents.filter(any_of(resource.condition() for resource in resources))
        .agg(F.array(*aggregations).alias("figures"))
        .select(F.inline("figures"))
        .withColumns(
            {"found": F.col("n_docs") > 0, "is_empty": F.col("n_matching") == 0}
        )
        .select("resource", "found", "n_docs", "n_matching", "is_empty")
    )
    if not missing_as_empty:
        missing = [row.resource for row in counts.filter(~F.col("found")).collect()]
        if missing:
            raise MissingResourceError(f"missing resources: {', '.join(missing)}")
    return counts


def limit_per_shard(
    documents: DataFrame,
    limit: int,
    sort_keys: Sequence[str | Column],
    shard_keys: Sequence[str] = ("_index", "_shard"),
    position_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` documents per shard, numbered from 1 in ``position_column``.

    A limit below 1 means unlimited: the sort is skipped and the position is null.
    """
    if limit < 1:
        return documents.withColumn(position_column, F.lit(None).cast("int"))

    def limit_per_group(df: DataFrame, *group_keys: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*sort_keys)
        )
        return df.withColumn(position_column, row_number).filter(
            F.col(position_column) <= limit
        )

    # Up to this threshold, Spark applies the limit in each task before the shuffle. Above it, a
    # salted pass does the same so that a large shard is never sorted by a single task.
    spark = documents.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(shuffle_partitions(spark)))
        documents = limit_per_group(documents, *shard_keys, salt)
    return limit_per_group(documents, *shard_keys)


def top_hits(
    documents: DataFrame, sort_keys: Sequence[str | Column], size: int
) -> DataFrame:
    """Return the top ``size`` documents with a 1-based ``position``, using a per-task top-N."""
    top_documents = documents.orderBy(*sort_keys).limit(size)
    # The unpartitioned window is safe because it runs after the limit.
    return top_documents.withColumn(
        "position", F.row_number().over(Window.orderBy(*sort_keys))
    )


def with_metadata(
    documents: DataFrame, metadata_field: str = "_metadata", version: bool = False
) -> DataFrame:
    """Add each document's non-null metadata as a map of strings."""
    metadata_columns = [
        *KEY_COLUMNS,
        "_parent",
        "_routing",
        *(["_version"] if version else []),
    ]
    names = [name for name in metadata_columns if name in documents.columns]
    values = F.array(*(F.col(name).cast("string") for name in names))
    metadata = F.map_from_arrays(F.lit(names), values)
    return documents.withColumn(
        metadata_field, F.map_filter(metadata, lambda _, value: value.isNotNull())
    )


def as_json(
    documents: DataFrame,
    metadata_field: str | None = None,
    version: bool = False,
    encoding: Encoding = Encoding(),
) -> DataFrame:
    """Replace each document body with a single-line JSON object in ``_source``.

    Stored JSON keeps its original representation; non-object values become an empty object. If
    ``metadata_field`` is set, the key (and optionally the version) is embedded under that name,
    overwriting any existing field.
    """
    reserved = reserved_columns(documents)
    if "_source" in documents.columns:
        documents, document = parse_objects(documents)
        json_text = F.when(~document.is_object, "{}")
        if metadata_field:
            other_members = F.map_filter(
                document.members, lambda name, _: name != metadata_field
            )
            without_metadata = F.coalesce(
                drop_member_lossless(F.col("_source"), metadata_field),
                F.to_json(other_members),
            )
            json_text = json_text.when(
                document[metadata_field].is_present, without_metadata
            )
        json_text = json_text.otherwise(to_single_line(F.col("_source")))
    else:
        json_text = encoding.to_json(
            f for f in body_fields(documents) if f.name != metadata_field
        )
    if metadata_field:
        metadata = F.to_json(F.struct(*KEY_COLUMNS, *(["_version"] if version else [])))
        prefix = F.concat(F.lit("{" + json.dumps(metadata_field) + ":"), metadata)
        # Replace the opening brace with a comma, or remove it if the object is empty.
        suffix = F.regexp_replace(
            F.regexp_replace(json_text, r"\A\s*\{\s*", ","), r"\A,(?=\})", ""
        )
        json_text = F.concat(prefix, suffix)
    for character in _UNICODE_LINE_BREAKS:
        json_text = F.replace(
            json_text, F.lit(character), F.lit(f"\\u{ord(character):04x}")
        )
    return documents.select(*reserved, json_text.alias("_source"))


def as_variant(documents: DataFrame, output_column: str = "doc") -> DataFrame:
    """Convert each typed or JSON document body to a single VARIANT column, preserving metadata."""
    reserved = reserved_columns(documents)
    if "_source" in documents.columns:
        parsed, document = parse_objects(documents)
        return parsed.select(*reserved, document.variant.alias(output_column))
    body = F.parse_json(Encoding(dates="iso").to_json(body_fields(documents)))
    return documents.select(*reserved, body.alias(output_column))
