"""Row routing: resolve each row's target resource, id and other metadata.

Any value extracted from a row can be specified as a dotted path, a constant written as
``<text>``, or an arbitrary Column for custom logic.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from docsheaf.documents import RESERVED_COLUMNS
from docsheaf.errors import SettingsError
from docsheaf.functions import dates, text
from docsheaf.functions.columns import column
from docsheaf.functions.json_values import Json
from docsheaf.functions.nested import CONTAINER_TYPES, resolve_field_path
from docsheaf.resources import Placeholder, Resource, ResourceTemplate

FieldSpec = str | Column

# Mappable metadata fields, and the accessor that converts each to its stored type.
METADATA_FORMS = {
    "id": "identifier",
    "parent": "identifier",
    "routing": "identifier",
    "ttl": "identifier",
    "timestamp": "instant",
    "version": "integer",
}


class Route(NamedTuple):
    """A target computed from user-defined expressions. A null index or type rejects the row."""

    index: Column
    type: Column

    @classmethod
    def own(cls) -> Route:
        """Route each row by its existing ``_index`` and ``_type`` columns."""
        return cls(F.col("_index"), F.col("_type"))


Target = str | Resource | Route


@dataclass
class Addressing:
    """Reserved columns to add to rows, and the not-null checks on them that reject a row."""

    columns: dict[str, Column] = field(default_factory=dict)
    checks: list[tuple[str, str, Column]] = field(default_factory=list)

    def __add__(self, other: Addressing) -> Addressing:
        return Addressing(self.columns | other.columns, self.checks + other.checks)

    def require(self, name: str, reason: str, condition: Column | None = None) -> None:
        self.checks.append(
            (name, reason, F.lit(True) if condition is None else condition)
        )


@dataclass(frozen=True, eq=False)
class TypedValue:
    """A value from a typed row, with the same accessors as a JSON value."""

    value: Column
    data_type: DataType
    is_present: Column

    @property
    def is_null(self) -> Column:
        return self.value.isNull()

    @property
    def identifier(self) -> Column:
        if isinstance(self.data_type, CONTAINER_TYPES):
            raise SettingsError(
                f"metadata cannot be of type {self.data_type.simpleString()}"
            )
        if isinstance(self.data_type, (TimestampType, TimestampNTZType)):
            return dates.to_iso(self.instant)
        return self.value.cast("string")

    string = identifier

    @property
    def instant(self) -> Column:
        return dates.to_instant(self.value, self.data_type)

    @property
    def integer(self) -> Column:
        if isinstance(self.data_type, IntegralType):
            return self.value.cast("long")
        if isinstance(self.data_type, dates.DATE_TYPES):
            return F.unix_micros(self.instant)
        return text.to_integer(self.identifier)


class RowValues:
    """Resolves field specs against a row's JSON document if it has one, otherwise its columns."""

    def __init__(self, df: DataFrame, document: Json | None = None):
        self._rows = df
        self._document = document

    def __getitem__(self, spec: FieldSpec) -> TypedValue | Json:
        if isinstance(spec, Column):
            return TypedValue(
                spec, self._rows.select(spec).schema[0].dataType, F.lit(True)
            )
        if spec.startswith("<") and spec.endswith(">"):
            is_integer = re.fullmatch(r"<(0|-?[1-9][0-9]{0,17})>", spec)
            return self[F.lit(int(spec[1:-1]) if is_integer else spec[1:-1])]
        if self._document is None or (
            spec in RESERVED_COLUMNS and spec in self._rows.columns
        ):
            return self.column(spec)
        return self._document.at(spec)

    def column(self, path: str) -> TypedValue:
        """Resolve a typed field. A null field still counts as present if its parent is not null."""
        parent, *nested_fields = resolve_field_path(self._rows.schema, path)
        value = column(parent.name)
        is_present = F.lit(True)
        for child in nested_fields:
            if isinstance(parent.dataType, ArrayType):
                raise SettingsError(
                    f"field {path!r} lies inside an array and has no single value"
                )
            value, is_present, parent = value[child.name], value.isNotNull(), child
        return TypedValue(value, parent.dataType, is_present)


def get_static_resource(target: Target) -> Resource | None:
    """Return the target's static resource, or None if it depends on row values."""
    if isinstance(target, str):
        return ResourceTemplate.parse(target).fixed
    return target if isinstance(target, Resource) else None


def route_rows(
    accessor: RowValues, target: Target, allow_numeric_names: bool = True
) -> Addressing:
    """Resolve ``_index`` and ``_type`` for each row.

    A row is rejected if a placeholder value is null, empty or an invalid date.

    Args:
        allow_numeric_names: Accept JSON integers as placeholder values, in addition to strings.
    """
    if resource := get_static_resource(target):
        return Addressing(resource.columns())
    addressing = Addressing()
    if isinstance(target, Route):
        for name, value in (("_index", target.index), ("_type", target.type)):
            addressing.columns[name] = value.cast("string")
            addressing.require(name, "unroutable")
        return addressing

    def render_segment(segment: str | Placeholder) -> Column:
        if isinstance(segment, str):
            return F.lit(segment)
        value = accessor[segment.path]
        if segment.date_pattern:
            return dates.format_utc(value.instant, segment.date_pattern)
        return text.empty_to_null(
            value.identifier if allow_numeric_names else value.string
        )

    template = ResourceTemplate.parse(target)
    for name, segments in (("_index", template.index), ("_type", template.type)):
        rendered_segments = [render_segment(segment) for segment in segments]
        addressing.columns[name] = F.concat(*rendered_segments)
        for segment, value in zip(segments, rendered_segments):
            if isinstance(segment, Placeholder):
                addressing.require(name, f"unroutable:{segment.path}", value.isNull())
    return addressing


def map_metadata(
    accessor: RowValues,
    mapping: Mapping[str, FieldSpec],
    metadata_col: str | None = None,
) -> Addressing:
    """Resolve ``_id``, ``_parent`` and the other mapped metadata columns.

    A row is rejected if a mapped path is missing, its value is invalid, or a mapped id is null.
    An id read from JSON must also be non-empty. Other metadata is nullable.

    Args:
        mapping: The source of each metadata field in ``METADATA_FORMS``.
        metadata_col: A column outside the document body whose non-null values override the
            mapping. Either a struct or map keyed by metadata field name, or a scalar id.
    """
    overrides = _side_values(accessor.column(metadata_col)) if metadata_col else {}
    addressing = Addressing()
    for name, value_type in METADATA_FORMS.items():
        candidates = [getattr(overrides[name], value_type)] if name in overrides else []
        if name in mapping:
            source = accessor[mapping[name]]
            mapped_value = getattr(source, value_type)
            is_json_id = name == "id" and isinstance(source, Json)
            candidates.append(
                text.empty_to_null(mapped_value) if is_json_id else mapped_value
            )
            if name == "id":
                addressing.require("_id", "missing_id")
            else:
                addressing.require(f"_{name}", f"missing_{name}", ~source.is_present)
                addressing.require(f"_{name}", f"bad_{name}", ~source.is_null)
        if candidates:
            addressing.columns[f"_{name}"] = F.coalesce(*candidates)
    return addressing


def _side_values(metadata: TypedValue) -> dict[str, TypedValue]:
    value = metadata.value
    data_type = metadata.data_type
    is_present = F.lit(True)
    if isinstance(data_type, StructType):
        unknown_fields = sorted(set(data_type.names) - set(METADATA_FORMS))
        if unknown_fields:
            raise SettingsError(
                f"side metadata has unknown fields: {', '.join(unknown_fields)}"
            )
        return {
            f.name: TypedValue(value[f.name], f.dataType, is_present) for f in data_type
        }
    if isinstance(data_type, MapType):
        return {
            name: TypedValue(
                F.try_element_at(value, F.lit(name)), data_type.valueType, is_present
            )
            for name in METADATA_FORMS
        }
    return {"id": metadata}
