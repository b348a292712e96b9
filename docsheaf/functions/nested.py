"""Schema-driven traversal of nested columns using native Spark expressions.

Paths are dot-separated field names. Array elements share the path of their array.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from docsheaf.errors import SettingsError, TypeConflictError
from docsheaf.functions.patterns import FieldFilter

CONTAINER_TYPES = (StructType, ArrayType, MapType)

Rewrite = Callable[[Column, DataType, str], Column | None]


def element_type(data_type: DataType) -> DataType:
    """Unwrap all array levels and return the innermost type."""
    while isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    return data_type


def array_depth(data_type: DataType) -> int:
    """Return the array nesting depth of a type."""
    return (
        1 + array_depth(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else 0
    )


def leaf_types(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield the path and type of every non-struct field, unwrapping arrays."""
    for field in schema:
        inner_type = element_type(field.dataType)
        if isinstance(inner_type, StructType):
            yield from leaf_types(inner_type, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, inner_type


def resolve_field_path(schema: StructType, path: str) -> list[StructField]:
    """Return the struct fields or map keys along a path. Top-level names may contain dots."""
    fields: list[StructField] = []
    parent: DataType = schema
    for name in [path] if path in schema.names else path.split("."):
        if isinstance(parent, MapType):
            parent = StructType([StructField(name, parent.valueType)])
        if not isinstance(parent, StructType) or name not in parent.names:
            raise SettingsError(
                f"no field {path!r} among the columns {', '.join(schema.names)}"
            )
        fields.append(parent[name])
        parent = element_type(parent[name].dataType)
    return fields


def build_nested_fields(values: Mapping[tuple[str, ...], Column]) -> list[Column]:
    """Build nested struct fields from columns keyed by path, given as a tuple of names."""
    nested: dict[str, dict] = defaultdict(dict)
    for (name, *subpath), value in values.items():
        nested[name][tuple(subpath)] = value
    fields = []
    for name, children in nested.items():
        if () in children and len(children) > 1:
            raise SettingsError(f"{name!r} cannot be both a value and an object")
        fields.append(
            (
                children[()]
                if () in children
                else F.struct(*build_nested_fields(children))
            ).alias(name)
        )
    return fields


def check_compatible_types(left: DataType, right: DataType, path: str = "") -> None:
    """Raise if two types cannot be merged losslessly. Structs may differ and numbers may widen.

    Spark would otherwise coerce strings to numbers when merging them, turning "007" into 7.
    """
    if isinstance(left, StructType) and isinstance(right, StructType):
        for name in sorted(set(left.names) & set(right.names)):
            check_compatible_types(
                left[name].dataType, right[name].dataType, f"{path}.{name}"
            )
    elif isinstance(left, ArrayType) and isinstance(right, ArrayType):
        check_compatible_types(left.elementType, right.elementType, path)
    elif isinstance(left, MapType) and isinstance(right, MapType):
        check_compatible_types(left.keyType, right.keyType, path)
        check_compatible_types(left.valueType, right.valueType, f"{path}.*")
    else:
        non_null_types = [t for t in (left, right) if not isinstance(t, NullType)]
        if (
            len(
                {
                    NumericType if isinstance(t, NumericType) else t
                    for t in non_null_types
                }
            )
            > 1
        ):
            type_names = " and ".join(t.simpleString() for t in non_null_types)
            raise TypeConflictError(f"field {path[1:]!r} cannot be both {type_names}")


def rewrite_values(
    value: Column, data_type: DataType, path: str, rewrite: Rewrite
) -> Column:
    """Rewrite a nested value top-down.

    ``rewrite(value, type, path)`` returns a replacement, or None to leave a leaf unchanged or
    recurse into a container. Null containers stay null.
    """
    replacement = rewrite(value, data_type, path)
    if replacement is not None:
        return replacement
    if isinstance(data_type, StructType):
        fields = [
            rewrite_values(
                value[name], data_type[name].dataType, f"{path}.{name}", rewrite
            )
            for name in data_type.names
        ]
        return F.when(
            value.isNotNull(), F.struct(*map(Column.alias, fields, data_type.names))
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: rewrite_values(
                element, data_type.elementType, path, rewrite
            ),
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value,
            lambda _, entry: rewrite_values(
                entry, data_type.valueType, f"{path}.*", rewrite
            ),
        )
    return value


def count_strings(
    value: Column, data_type: DataType, predicate: Callable[[Column], Column]
) -> Column:
    """Count the strings in a nested value that satisfy ``predicate``."""
    if isinstance(data_type, StringType):
        return F.when(predicate(value), 1).otherwise(0)
    if isinstance(data_type, StructType):
        counts = (
            count_strings(value[field.name], field.dataType, predicate)
            for field in data_type
        )
        return sum(counts, F.lit(0))
    if isinstance(data_type, MapType):
        return count_strings(
            F.map_values(value), ArrayType(data_type.valueType), predicate
        )
    if isinstance(data_type, ArrayType):
        inner_type = data_type.elementType
        total = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + count_strings(item, inner_type, predicate),
        )
        return F.coalesce(total, F.lit(0))
    return F.lit(0)


def keeps_any_leaf(data_type: DataType, path: str, field_filter: FieldFilter) -> bool:
    """Check whether the filter can keep at least one leaf of a field."""
    inner_type = element_type(data_type)
    if field_filter.exclude.matches(path):
        return False
    if isinstance(inner_type, StructType):
        return any(
            keeps_any_leaf(field.dataType, f"{path}.{field.name}", field_filter)
            for field in inner_type
        )
    if isinstance(inner_type, MapType):
        return field_filter.include.may_match_below(path)
    return field_filter.include.matches(path)


def prune_value(
    value: Column, data_type: DataType, path: str, field_filter: FieldFilter
) -> Column:
    """Drop the leaves that the filter rejects. The field must satisfy :func:`keeps_any_leaf`."""
    if not isinstance(element_type(data_type), CONTAINER_TYPES):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda item: prune_value(item, data_type.elementType, path, field_filter),
        )
    if isinstance(data_type, MapType):
        return _prune_by_row(value, data_type, F.lit(path), field_filter)
    fields = []
    for field in data_type:
        child_path = f"{path}.{field.name}"
        if keeps_any_leaf(field.dataType, child_path, field_filter):
            pruned = prune_value(
                value[field.name], field.dataType, child_path, field_filter
            )
            fields.append(pruned.alias(field.name))
    return F.when(value.isNotNull(), F.struct(*fields))


def _prune_by_row(
    value: Column, data_type: DataType, path: Column, field_filter: FieldFilter
) -> Column:
    """Prune a map and its descendants per row, since map keys are part of the path.

    The schema cannot vary between rows, so dropped struct fields are set to null.
    """

    def child_path(name: Column) -> Column:
        return F.concat(path, F.lit("."), name.cast("string"))

    def should_keep(name: Column, member_type: DataType) -> Column:
        not_excluded = ~field_filter.exclude.condition(child_path(name))
        if isinstance(element_type(member_type), CONTAINER_TYPES):
            return not_excluded
        return not_excluded & field_filter.include.condition(child_path(name))

    if isinstance(data_type, MapType):
        entries = F.map_filter(
            value, lambda key, _: should_keep(key, data_type.valueType)
        )
        return F.transform_values(
            entries,
            lambda key, entry: _prune_by_row(
                entry, data_type.valueType, child_path(key), field_filter
            ),
        )
    if isinstance(data_type, ArrayType):
        inner_type = data_type.elementType
        return F.transform(
            value, lambda item: _prune_by_row(item, inner_type, path, field_filter)
        )
    if isinstance(data_type, StructType):
        fields = []
        for field in data_type:
            name = F.lit(field.name)
            pruned = _prune_by_row(
                value[field.name], field.dataType, child_path(name), field_filter
            )
            fields.append(
                F.when(should_keep(name, field.dataType), pruned).alias(field.name)
            )
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
