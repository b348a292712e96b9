"""Path-based access to JSON values, built on Spark's VARIANT type.

Spark's variant casts are lenient: the number 7 can be read as the string "7" and vice versa.
Each :class:`Json` accessor accepts a single JSON kind and returns null for the others, so every
type conversion in the library is explicit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.functions.columns import (
    column,
    with_column_computed_once,
    let,
    array_or_empty,
    quote_identifier,
)
from docsheaf.functions.dates import from_millis, iso_to_millis

PARSED_COLUMN = "_parsed"

# Randomly generated per process so that input cannot be crafted to contain it.
_END_SENTINEL = uuid.uuid4().hex


def parse_objects(
    df: DataFrame, text: str | Column = "_source"
) -> tuple[DataFrame, Json]:
    """Parse a column of JSON text or UTF-8 bytes, once per row.

    Returns the DataFrame with the temporary column ``_parsed``, and the document as a
    :class:`Json` value. The value is absent, and therefore has no members, unless the text is
    exactly one strictly valid JSON object.
    """
    text = column(text).cast("string")
    # The parser ignores anything after the first value, so two concatenated records would parse
    # as one. Wrap the text in an array that ends with a sentinel to detect trailing content.
    envelope = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    )
    parsed = Json(F.col(PARSED_COLUMN))
    is_single_object = (
        parsed.item(0).is_object & parsed.item(1)[_END_SENTINEL].is_present
    )
    df = df.withColumn(PARSED_COLUMN, envelope)
    df = with_column_computed_once(
        df, PARSED_COLUMN, F.when(is_single_object, F.col(PARSED_COLUMN))
    )
    return df, _Document(F.col(PARSED_COLUMN), base="$[0]", source=text)


def leaf_paths(document: Json, text: Column) -> Column:
    """Return the sorted paths of all non-object members. Arrays are not traversed.

    Objects are traversed breadth-first. The number of opening braces in the document's ``text``
    is an upper bound on its depth.
    """

    def build_entries(prefix: Column, members: Column) -> Column:
        return F.transform(
            F.map_entries(members),
            lambda member: F.struct(
                F.concat(prefix, member["key"]).alias("path"),
                Json(member["value"]).members.alias("members"),
            ),
        )

    def build_state(paths: Column, level_entries: Column) -> Column:
        def split_entries(entries: Column) -> Column:
            leaves = F.filter(entries, lambda entry: entry["members"].isNull())["path"]
            objects = F.filter(entries, lambda entry: entry["members"].isNotNull())
            return F.struct(
                F.concat(paths, leaves).alias("found"), objects.alias("objects")
            )

        return let(level_entries, split_entries)

    def expand_level(state: Column, _: Column) -> Column:
        children = F.transform(
            state["objects"],
            lambda obj: build_entries(
                F.concat(obj["path"], F.lit(".")), obj["members"]
            ),
        )
        is_done = F.size(state["objects"]) == 0
        return F.when(is_done, state).otherwise(
            build_state(state["found"], F.flatten(children))
        )

    initial_state = build_state(
        F.array().cast("array<string>"),
        array_or_empty(build_entries(F.lit(""), document.members)),
    )
    n_braces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("{")))
    levels = array_or_empty(F.array_repeat(F.lit(0), n_braces - 1))
    return F.aggregate(
        levels, initial_state, expand_level, lambda state: F.sort_array(state["found"])
    )


def unpack_members(
    df: DataFrame, document: Json, names: Iterable[str]
) -> tuple[DataFrame, dict[str, Json]]:
    """Extract multiple members in a single pass, replacing the parsed document column.

    Each lookup by path searches the member names, which is expensive for wide schemas.
    """
    names = list(dict.fromkeys(names))

    def to_struct_ddl(fields: Iterable[str]) -> str:
        return f"struct<{','.join(f'{quote_identifier(field)}:variant' for field in fields)}>"

    # Rename members by position because Spark cannot distinguish names that differ only in case.
    ordinals = [str(ordinal) for ordinal in range(len(names))]
    df = with_column_computed_once(
        df,
        PARSED_COLUMN,
        document.cast(to_struct_ddl(names)).cast(to_struct_ddl(ordinals)),
    )
    return df, {
        name: Json(F.col(PARSED_COLUMN)[ordinal])
        for name, ordinal in zip(names, ordinals)
    }


class Json:
    """A per-row JSON value, defined by a VARIANT column and a path within it."""

    def __init__(
        self,
        root: Column,
        steps: str = "",
        *,
        base: str = "$",
        source: Column | None = None,
    ):
        self._root = root
        self._steps = steps
        self._base = base
        self._source = source

    def __getitem__(self, name: str) -> Json:
        """Return the member with this exact name; absent if this value is not an object."""
        if "'" in name:
            return Json(F.try_element_at(self.members, F.lit(name)))
        return self._step(f"['{name}']")

    def item(self, index: int) -> Json:
        """Return the element at a zero-based index; absent if this value is not an array."""
        return self._step(f"[{index}]")

    def at(self, path: str | Iterable[str]) -> Json:
        """Return the value at a dotted path or list of member names. Arrays are not traversed."""
        return reduce(
            Json.__getitem__, path.split(".") if isinstance(path, str) else path, self
        )

    def _step(self, step: str) -> Json:
        return Json(
            self._root, self._steps + step, base=self._base, source=self._source
        )

    def cast(self, ddl_type: str) -> Column:
        """Cast the value using Spark's lenient rules, returning null on failure."""
        return F.try_variant_get(self._root, self._base + self._steps, ddl_type)

    @cached_property
    def variant(self) -> Column:
        return self._root if self._base + self._steps == "$" else self.cast("variant")

    @cached_property
    def _type_name(self) -> Column:
        return F.schema_of_variant(self.variant)

    @cached_property
    def is_present(self) -> Column:
        """True if the value exists, even if it is a JSON null."""
        return self.variant.isNotNull()

    @cached_property
    def is_null(self) -> Column:
        """True if the value is absent or a JSON null."""
        return ~self.is_present | F.is_variant_null(self.variant)

    @cached_property
    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    @cached_property
    def is_string(self) -> Column:
        return self._type_name.eqNullSafe("STRING")

    @cached_property
    def is_number(self) -> Column:
        is_numeric_type = F.substring(self._type_name, 1, 7).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
        return is_numeric_type.eqNullSafe(True)

    @cached_property
    def kind(self) -> Column:
        """``absent``, ``null``, ``string``, ``number``, ``boolean``, ``object`` or ``array``."""
        return (
            F.when(self._type_name.isNull(), "absent")
            .when(self._type_name == "STRING", "string")
            .when(self._type_name == "VOID", "null")
            .when(self._type_name == "BOOLEAN", "boolean")
            .when(self._type_name.startswith("OBJECT"), "object")
            .when(self._type_name.startswith("ARRAY"), "array")
            .otherwise("number")
        )

    @cached_property
    def string(self) -> Column:
        # Strings are the only JSON values that Spark casts to binary.
        return self.cast("binary").cast("string")

    @cached_property
    def boolean(self) -> Column:
        return F.when(self._type_name == "BOOLEAN", self.cast("boolean"))

    @cached_property
    def number(self) -> Column:
        return F.when(self.is_number, self.cast("double"))

    @cached_property
    def integer(self) -> Column:
        """The value as a bigint if it is an integer literal that fits in 64 bits."""
        return F.when(self._type_name == "BIGINT", self.cast("bigint"))

    @cached_property
    def integer_text(self) -> Column:
        """An integer as a string; not limited to 64 bits when the source text is available."""
        digits = self.integer.cast("string")
        if self._source is None:
            return digits
        # Beyond 64 bits, VARIANT cannot distinguish integers from decimals; use the source text.
        raw_text = F.get_json_object(self._source, "$" + self._steps)
        overflows_long = F.abs(self.number) >= float(2**63)
        return F.coalesce(
            digits,
            F.when(overflows_long, F.regexp_substr(raw_text, F.lit(r"\A-?\d+\z"))),
        )

    @cached_property
    def identifier(self) -> Column:
        """A string or integer normalized to a string, so that 7 and "7" compare equal."""
        return F.coalesce(self.string, self.integer_text)

    @cached_property
    def instant(self) -> Column:
        """A timestamp parsed from integer epoch milliseconds or an ISO string."""
        return from_millis(F.coalesce(self.integer, iso_to_millis(self.string)))

    @cached_property
    def members(self) -> Column:
        """An object as ``map<string,variant>``."""
        return self.cast("map<string,variant>")

    @cached_property
    def elements(self) -> Column:
        """An array as ``array<variant>``."""
        return self.cast("array<variant>")

    @cached_property
    def json_text(self) -> Column:
        """The value serialized as compact JSON, or null if absent."""
        return F.to_json(self.variant)

    def is_nested(
        self, depth: int, predicate: Callable[[Json], Column], nulls: bool = False
    ) -> Column:
        """Check for arrays nested ``depth`` levels deep whose elements all satisfy ``predicate``.

        If ``nulls`` is true, null elements are allowed at any level.
        """
        if depth == 0:
            return predicate(self)

        def is_valid_element(variant: Column) -> Column:
            element = Json(variant)
            matches = element.is_nested(depth - 1, predicate, nulls)
            return element.is_null | matches if nulls else matches

        return F.forall(self.elements, is_valid_element).eqNullSafe(True)


class _Document(Json):
    """The root of a parsed document, which is either an object or absent."""

    @cached_property
    def is_present(self) -> Column:
        return self._root.isNotNull()

    @cached_property
    def is_object(self) -> Column:
        return self.is_present
