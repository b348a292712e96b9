"""Prune, rename and convert the fields of typed documents without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from docsheaf.documents import body_fields, reserved_columns
from docsheaf.errors import SettingsError, check_choice
from docsheaf.functions import nested, text
from docsheaf.functions.columns import column
from docsheaf.functions.json_trees import prune_json
from docsheaf.functions.patterns import FieldFilter
from docsheaf.operators.audit import MISSING_FIELD_POLICIES, report_unknown_path

Converter = Callable[[Column], Column]


def prune_fields(documents: DataFrame, field_filter: FieldFilter) -> DataFrame:
    """Keep the typed or JSON body fields that match the filter. Metadata is always preserved."""
    if field_filter.keeps_everything:
        return documents
    selected = []
    for body_field in body_fields(documents):
        value = column(body_field.name)
        if body_field.name == "_source":
            selected.append(
                prune_json(value, field_filter)["doc"].alias(body_field.name)
            )
        elif nested.keeps_any_leaf(body_field.dataType, body_field.name, field_filter):
            selected.append(
                nested.prune_value(
                    value, body_field.dataType, body_field.name, field_filter
                ).alias(body_field.name)
            )
    return documents.select(*reserved_columns(documents), *selected)


@dataclass(frozen=True)
class FieldNames:
    """Mapping from table column names to document field paths.

    Attributes:
        aliases: The dotted document path of a column, such as ``@timestamp`` or ``maker.name``.
        lowercase: Whether to lowercase unaliased column names, as in case-insensitive SQL.
    """

    aliases: Mapping[str, str] = field(default_factory=dict)
    lowercase: bool = False

    def path_of(self, column_name: str) -> str:
        return self.aliases.get(
            column_name, column_name.lower() if self.lowercase else column_name
        )

    def document_members(self, columns: Iterable[str]) -> list[Column]:
        """Alias columns to their document field names. Dotted aliases build nested objects."""
        columns_by_path = {}
        for name in columns:
            path = self.path_of(name)
            segments = tuple(path.split(".")) if name in self.aliases else (path,)
            if segments in columns_by_path:
                raise SettingsError(f"more than one column is mapped to {path!r}")
            columns_by_path[segments] = column(name)
        return nested.build_nested_fields(columns_by_path)


def select_fields(
    documents: DataFrame,
    columns: Iterable[str],
    field_names: FieldNames = FieldNames(),
    on_missing: str = "warn",
) -> DataFrame:
    """Select the requested columns in order, reading each from its path in a typed document.

    Args:
        on_missing: Policy for paths missing from the schema. ``ignore`` returns null, ``warn``
            returns null and logs a warning, and ``strict`` raises an error.
    """
    check_choice("policy for missing fields", on_missing, MISSING_FIELD_POLICIES)
    selected = []
    for name in columns:
        path = field_names.path_of(name)
        try:
            root, *subfields = nested.resolve_field_path(documents.schema, path)
            value = reduce(
                lambda parent, child: parent[child.name], subfields, column(root.name)
            )
        except SettingsError:
            report_unknown_path(documents.schema, path, on_missing)
            value = F.lit(None).cast("string")
        selected.append(value.alias(name))
    return documents.select(*reserved_columns(documents), *selected)


def to_document_names(df: DataFrame, field_names: FieldNames) -> DataFrame:
    """Rename body columns to their document field names."""
    if field_names == FieldNames():
        return df
    members = field_names.document_members(
        body_field.name for body_field in body_fields(df)
    )
    return df.select(*reserved_columns(df), *members)


@dataclass(frozen=True)
class Converters:
    """User-defined value converters, as Column-to-Column functions.

    Paths traverse arrays, and a path converter takes precedence over a type converter.
    Converters apply only to scalar values and preserve nulls.
    """

    by_path: Mapping[str, Converter] = field(default_factory=dict)
    by_type: Mapping[type[DataType], Converter] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.by_path or self.by_type)

    def convert(self, value: Column, data_type: DataType, path: str) -> Column | None:
        if isinstance(data_type, nested.CONTAINER_TYPES):
            return None
        type_converters = (
            self.by_type[cls] for cls in self.by_type if isinstance(data_type, cls)
        )
        converter = self.by_path.get(path) or next(type_converters, None)
        return F.when(value.isNotNull(), converter(value)) if converter else None


def convert_values(documents: DataFrame, converters: Converters) -> DataFrame:
    """Apply converters recursively to the body fields."""
    if not converters:
        return documents
    return documents.withColumns(
        {
            body_field.name: nested.rewrite_values(
                column(body_field.name),
                body_field.dataType,
                body_field.name,
                converters.convert,
            )
            for body_field in body_fields(documents)
        }
    )


def blanks_to_null(
    documents: DataFrame, enabled: bool = True, count_as: str | None = None
) -> DataFrame:
    """Recursively replace empty and whitespace-only strings with null. Values are not trimmed.

    Args:
        count_as: Name of an output column for the number of replacements in each row.
    """
    new_columns, blank_counts = {}, []
    for body_field in body_fields(documents) if enabled else []:
        value = column(body_field.name)
        new_columns[body_field.name] = nested.rewrite_values(
            value, body_field.dataType, body_field.name, _blank_to_null
        )
        blank_counts.append(
            nested.count_strings(value, body_field.dataType, text.is_blank)
        )
    if count_as:
        new_columns[count_as] = sum(blank_counts, F.lit(0))
    return documents.withColumns(new_columns)


def _blank_to_null(value: Column, data_type: DataType, _: str) -> Column | None:
    return text.blank_to_null(value) if isinstance(data_type, StringType) else None
