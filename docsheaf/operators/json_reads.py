"""Operators for reading schemaless documents. Each parses ``_source`` once and does not shuffle."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docsheaf.functions.coercion import MEMBER_METADATA_KEY, Coercion, member_name
from docsheaf.functions.columns import (
    all_matching_labels,
    as_schema,
    column,
    array_or_empty,
)
from docsheaf.functions.json_trees import (
    select_mapped_lossless,
    extract_values_lossless,
)
from docsheaf.functions.json_values import (
    PARSED_COLUMN,
    Json,
    parse_objects,
    unpack_members,
)
from docsheaf.operators.fields import FieldNames

_BAD_VALUE_TYPE = "struct<path:string,json:string>"


def read_typed(
    documents: DataFrame,
    schema: StructType | str,
    *,
    names: FieldNames = FieldNames(),
    coercion: Coercion = Coercion(),
    objects_only: bool = False,
    bad_fields_as: str | None = None,
    bad_values_as: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replace ``_source`` with the columns of ``schema``. Missing and invalid values become null.

    Args:
        names: Document paths for columns whose name differs from their source field.
        objects_only: Drop rows that are not JSON objects instead of returning nulls.
        bad_fields_as: Name of an output column listing the paths that failed type coercion.
        bad_values_as: Name of an output column listing invalid values as ``path`` and ``json``.
        strict: Fail on the first invalid value, reporting the field and the value.
    """
    schema = as_schema(schema)
    parsed_df, document = parse_objects(documents)
    if objects_only:
        parsed_df = parsed_df.filter(document.is_object)
    path_segments = [
        (
            [member_name(field)]
            if MEMBER_METADATA_KEY in field.metadata
            else names.path_of(field.name).split(".")
        )
        for field in schema
    ]
    parsed_df, members = unpack_members(
        parsed_df, document, [first for first, *_ in path_segments]
    )
    sources = [
        (field, ".".join([first, *rest]), members[first].at(rest))
        for field, (first, *rest) in zip(schema, path_segments)
    ]
    other_cols = [
        column(name)
        for name in parsed_df.columns
        if name not in ("_source", *schema.names)
    ]
    typed_df = parsed_df.select(
        *other_cols, *(coercion.read_field(value, field) for field, _, value in sources)
    )
    if not (strict or bad_fields_as or bad_values_as):
        return typed_df.drop(PARSED_COLUMN)

    leaves = [
        leaf
        for field, path, value in sources
        for leaf in coercion.bad_values(value, field, path, column(field.name))
    ]
    if strict:
        error_messages = [
            F.when(
                is_bad,
                F.concat(F.lit(f"field {path} has the bad value "), value.json_text),
            )
            for path, value, is_bad in leaves
        ]
        first_error = F.coalesce(*error_messages, F.lit(None).cast("string"))
        typed_df = typed_df.filter(
            F.assert_true(first_error.isNull(), first_error).isNull()
        )
    if bad_fields_as:
        bad_paths = all_matching_labels((leaf.path, leaf.is_bad) for leaf in leaves)
        typed_df = typed_df.withColumn(bad_fields_as, bad_paths)
    if bad_values_as:
        entries = [
            F.when(is_bad, F.struct(F.lit(path), value.json_text))
            for path, value, is_bad in leaves
        ]
        typed_entries = (
            entry.cast(_BAD_VALUE_TYPE) for entry in [*entries, F.lit(None)]
        )
        typed_df = typed_df.withColumn(
            bad_values_as, F.array_compact(F.array(*typed_entries))
        )
    return typed_df.drop(PARSED_COLUMN)


def top_level_fields(documents: DataFrame) -> DataFrame:
    """Explode each document into one row per top-level field, without requiring a schema.

    Adds ``field``, ``kind``, ``text_value``, ``number_value`` and ``n_children``.
    """
    parsed_df, document = parse_objects(documents)
    exploded_df = parsed_df.select(
        "*", F.explode(document.members).alias("field", "_value")
    )
    value = Json(F.col("_value"))
    n_children = F.coalesce(
        F.array_size(value.elements), F.array_size(F.map_keys(value.members))
    )
    fields_df = exploded_df.withColumns(
        {**_describe_value(value), "n_children": n_children}
    )
    return fields_df.drop("_source", PARSED_COLUMN, "_value")


def extract_paths(documents: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return one row per document and dotted path. Missing paths have kind ``absent``, not ``null``.

    Adds ``path``, ``kind``, ``text_value``, ``number_value`` and, for objects and arrays,
    ``json_value``. Paths traverse objects only.
    """
    lossless_df = documents.withColumn(
        "_exact", extract_values_lossless(F.col("_source"), paths)
    )
    parsed_df, document = parse_objects(lossless_df)
    lookups = [
        F.struct(
            F.lit(path).alias("path"),
            document.at(path).variant.alias("_value"),
            F.col("_exact")[i].alias("_text"),
        )
        for i, path in enumerate(paths)
    ]
    exploded_df = parsed_df.select("*", F.inline(F.array(*lookups)))
    value = Json(F.col("_value"))
    json_value = F.when(
        F.col("kind").isin("object", "array"), F.coalesce("_text", value.json_text)
    )
    return (
        exploded_df.withColumns(_describe_value(value))
        .withColumn("json_value", json_value)
        .drop("_source", PARSED_COLUMN, "_exact", "_value", "_text")
    )


def _describe_value(value: Json) -> dict[str, Column]:
    return {
        "kind": value.kind,
        "text_value": F.when(
            value.kind.isin("string", "boolean"), value.cast("string")
        ),
        "number_value": value.number,
    }


def drop_unmapped(
    documents: DataFrame, mapping: StructType | str, keep_unmapped: bool = False
) -> DataFrame:
    """Remove fields that are not in ``mapping`` from ``_source`` and list them in ``unmapped``.

    Recurses only into the mapping's struct fields. Mapped values keep their JSON types.
    Rows that are not JSON objects are dropped.

    Args:
        keep_unmapped: List the unmapped fields without modifying the documents.
    """
    parsed_df, document = parse_objects(documents)
    mapped_json, unmapped_paths = _split_by_mapping(document, as_schema(mapping), "")
    result_df = parsed_df.filter(document.is_object).withColumn(
        "unmapped", F.sort_array(unmapped_paths)
    )
    if not keep_unmapped:
        mapped_json = F.coalesce(
            select_mapped_lossless(F.col("_source"), as_schema(mapping)), mapped_json
        )
        source = F.when(F.array_size("unmapped") > 0, mapped_json).otherwise(
            F.col("_source")
        )
        result_df = result_df.withColumn("_source", source)
    return result_df.drop(PARSED_COLUMN)


def _split_by_mapping(
    value: Json, mapping: StructType, prefix: str
) -> tuple[Column, Column]:
    """Return a value's mapped fields as JSON text, and the paths of its unmapped fields."""
    extra_names = F.array_except(F.map_keys(value.members), F.lit(mapping.names))
    unmapped_paths = [
        array_or_empty(
            F.transform(extra_names, lambda name: F.concat(F.lit(prefix), name))
        )
    ]
    members = []
    for field in mapping:
        member = value[field.name]
        member_json = member.json_text
        if isinstance(field.dataType, StructType):
            member_json, nested_paths = _split_by_mapping(
                member, field.dataType, f"{prefix}{field.name}."
            )
            unmapped_paths.append(nested_paths)
        members.append(F.concat(F.lit(json.dumps(field.name) + ":"), member_json))
    mapped_json = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    return F.when(value.is_object, mapped_json).otherwise(value.json_text), F.concat(
        *unmapped_paths
    )
