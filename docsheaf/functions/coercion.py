"""Coercion of JSON values to Spark types."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from docsheaf.errors import SettingsError
from docsheaf.functions import text
from docsheaf.functions.columns import any_of, first_matching_label
from docsheaf.functions.dates import utc_day
from docsheaf.functions.geo import GEO_READERS
from docsheaf.functions.json_values import Json
from docsheaf.functions.nested import array_depth, element_type

# StructField.metadata keys: the source JSON member, if it differs from the field name, and the
# geo type ("point" or "shape").
MEMBER_METADATA_KEY = "member"
GEO_METADATA_KEY = "geo"


class BadValue(NamedTuple):
    """A check that flags a field whose value cannot be coerced to its type."""

    path: str
    value: Json
    is_bad: Column


@dataclass(frozen=True)
class Coercion:
    """Rules for coercing JSON values to Spark types. Incompatible values become null.

    Structs accept objects and match members by exact name. Timestamps accept epoch milliseconds
    and ISO strings, as do dates, which use the UTC day. Binary fields accept Base64. Arrays also
    accept a single value or a shallower array, wrapped in the fewest one-element arrays needed.

    Attributes:
        lenient: Also parse numbers and booleans from strings, and truncate fractional values
            toward zero for integer types.
        blank_as_null: Convert empty and whitespace-only strings to null.
        anything_as_text: Accept any value for string fields, serializing non-strings as JSON.
    """

    lenient: bool = True
    blank_as_null: bool = True
    anything_as_text: bool = False

    def read_field(self, value: Json, field: StructField) -> Column:
        if GEO_METADATA_KEY in field.metadata:
            geo_value = GEO_READERS[field.metadata[GEO_METADATA_KEY]].read(value)
            return geo_value.cast(field.dataType).alias(field.name)
        return self.read(value, field.dataType).alias(field.name)

    def read(self, value: Json, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            fields = [
                self.read_field(get_member(value, field), field) for field in data_type
            ]
            return F.when(value.is_object, F.struct(*fields))
        if isinstance(data_type, ArrayType):
            return self._read_array(
                value, element_type(data_type), array_depth(data_type)
            )
        if isinstance(data_type, MapType) and isinstance(data_type.keyType, StringType):
            return F.transform_values(
                value.members,
                lambda _, member: self.read(Json(member), data_type.valueType),
            )
        return self._read_scalar(value, data_type)

    def bad_values(
        self, value: Json, field: StructField, path: str, coerced: Column | None = None
    ) -> Iterator[BadValue]:
        """Yield type checks for a field and its nested fields, reusing ``coerced`` if provided.

        Missing, null and blank values are valid. An entire array or map is invalid if any of its
        elements is invalid.
        """
        data_type = field.dataType
        has_members = (
            isinstance(data_type, StructType) and GEO_METADATA_KEY not in field.metadata
        )
        if coerced is not None:
            coercion_failed = coerced.isNull()
        else:
            coercion_failed = (
                ~value.is_object
                if has_members
                else self.read_field(value, field).isNull()
            )
        if isinstance(data_type, StringType):
            is_exempt = value.is_string
        else:
            is_exempt = text.is_json_whitespace(value.string).eqNullSafe(True)
        if isinstance(data_type, MapType):
            coercion_failed |= self._has_bad_item(
                F.map_values(value.members), data_type.valueType
            )
        item_type = element_type(data_type)
        depth = array_depth(data_type)
        if depth and isinstance(item_type, (StructType, MapType)):
            items = self._wrapped(value, item_type, depth)
            for _ in range(depth - 1):
                items = F.flatten(F.array_compact(items))
            coercion_failed |= self._has_bad_item(items, item_type)
        yield BadValue(path, value, coercion_failed & ~value.is_null & ~is_exempt)
        for member in data_type if has_members else []:
            member_path = f"{path}.{member_name(member)}"
            member_value = get_member(value, member)
            coerced_member = None if coerced is None else coerced[member.name]
            yield from self.bad_values(
                member_value, member, member_path, coerced_member
            )

    def first_bad_path(self, document: Json, mapping: StructType) -> Column:
        """Return the path of the first mapped value that fails coercion, or null if none does."""
        return first_matching_label(
            (check.path, check.is_bad)
            for field in mapping
            for check in self.bad_values(
                get_member(document, field), field, member_name(field)
            )
        )

    def _has_bad_item(self, items: Column, data_type: DataType) -> Column:
        def is_invalid(item: Column) -> Column:
            checks = self.bad_values(Json(item), StructField("item", data_type), "")
            return any_of(check.is_bad for check in checks)

        return F.exists(items, is_invalid).eqNullSafe(True)

    def _read_array(self, value: Json, item_type: DataType, depth: int) -> Column:
        def coerce_nested(variants: Column, levels: int) -> Column:
            if levels == 0:
                return self.read(Json(variants), item_type)
            return F.transform(variants, lambda item: coerce_nested(item, levels - 1))

        return coerce_nested(self._wrapped(value, item_type, depth), depth)

    def _wrapped(self, value: Json, item_type: DataType, depth: int) -> Column:
        """Return the value as variant arrays nested to ``depth``, or null on a type mismatch."""

        def matches_type(element: Json) -> Column:
            if isinstance(item_type, (StructType, MapType)):
                return element.is_object
            if isinstance(item_type, StringType):
                return (
                    element.elements.isNull()
                    if self.anything_as_text
                    else element.is_string
                )
            return self._read_scalar(element, item_type).isNotNull()

        wrapped = F.when(value.is_null, None)
        for source_depth in range(depth, -1, -1):
            variants = value.cast(
                "array<" * source_depth + "variant" + ">" * source_depth
            )
            for _ in range(depth - source_depth):
                variants = F.array(variants)
            wrapped = wrapped.when(
                value.is_nested(source_depth, matches_type, nulls=True), variants
            )
        return wrapped

    def _read_scalar(self, value: Json, data_type: DataType) -> Column:
        if isinstance(data_type, StringType):
            string = value.cast("string") if self.anything_as_text else value.string
            return text.blank_to_null(string) if self.blank_as_null else string
        if isinstance(data_type, BooleanType):
            return self._or_spelled(value.boolean, text.to_boolean(value.string))
        if isinstance(data_type, IntegralType) and not self.lenient:
            return value.integer.try_cast(data_type)
        if isinstance(data_type, NumericType):
            number = F.when(value.is_number, value.cast(data_type.simpleString()))
            parse = (
                text.to_integer
                if isinstance(data_type, IntegralType)
                else text.to_number
            )
            return self._or_spelled(number, parse(value.string, data_type))
        if isinstance(data_type, TimestampType):
            return value.instant
        if isinstance(data_type, DateType):
            return utc_day(value.instant)
        if isinstance(data_type, BinaryType):
            return F.try_to_binary(value.string, F.lit("base64"))
        if isinstance(data_type, VariantType):
            return value.variant
        if isinstance(data_type, NullType):
            return F.lit(None)
        raise SettingsError(f"JSON cannot be read as {data_type.simpleString()}")

    def _or_spelled(self, native_value: Column, parsed_value: Column) -> Column:
        return F.coalesce(native_value, parsed_value) if self.lenient else native_value


def member_name(field: StructField) -> str:
    """Return the name of the field's source JSON member."""
    return field.metadata.get(MEMBER_METADATA_KEY, field.name)


def get_member(parent: Json, field: StructField) -> Json:
    return parent[member_name(field)]
