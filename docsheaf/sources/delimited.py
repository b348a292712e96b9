"""Parse and format unquoted delimited text whose cells may contain arrays and maps.

Spark's CSV reader does not support arrays or maps, and cannot report which cell failed to parse.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from docsheaf.errors import SettingsError
from docsheaf.functions import dates, text
from docsheaf.functions.columns import (
    as_schema,
    column,
    with_column_computed_once,
    first_matching_label,
    let,
)

_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


@dataclass(frozen=True)
class DelimitedFormat:
    """A line format defined by its cell, collection element and map key delimiters."""

    cells: str = "\t"
    elements: str = ","
    keys: str = ":"

    def parse(
        self,
        lines: DataFrame,
        schema: StructType | str,
        line: str = "line",
        required: Iterable[str] = (),
    ) -> DataFrame:
        """Add a column for each schema field, parsed from the cell at the same position.

        Values are not trimmed and extra cells are ignored. Missing, empty and malformed cells
        become null. ``_reason`` identifies the first malformed or missing required cell.
        """
        schema, required = as_schema(schema), set(required)
        cells = F.split(column(line), re.escape(self.cells), len(schema) + 1)
        raw = [text.empty_to_null(F.get("_cells", i)) for i in range(len(schema))]
        typed = [
            self._read(cell, field.dataType).alias(field.name)
            for cell, field in zip(raw, schema)
        ]
        checks = []
        for cell, name in zip(raw, schema.names):
            checks.append(
                (f"bad_{name}", cell.isNotNull() & F.col("_typed")[name].isNull())
            )
            if name in required:
                checks.append((f"missing_{name}", cell.isNull()))
        parsed = with_column_computed_once(
            lines.withColumn("_cells", cells), "_typed", F.struct(*typed)
        )
        reason = first_matching_label(checks).alias("_reason")
        return parsed.select(*map(column, lines.columns), "_typed.*", reason)

    def format(self, values: Sequence[Column]) -> Column:
        """Format scalar values as a delimited line. Nulls become empty cells.

        Backslashes, tabs, line breaks and the cell delimiter are escaped with a backslash.
        """
        escapes = {**_ESCAPES, self.cells: _ESCAPES.get(self.cells, "\\" + self.cells)}
        cells = []
        for value in values:
            cell = F.coalesce(value.cast("string"), F.lit(""))
            for raw, escaped in escapes.items():
                cell = F.replace(cell, F.lit(raw), F.lit(escaped))
            cells.append(cell)
        return F.concat_ws(self.cells, *cells)

    def _read(self, cell: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            elements = F.split(cell, re.escape(self.elements))
            return F.transform(
                elements, lambda element: _parse_scalar(element, data_type.elementType)
            )
        if isinstance(data_type, MapType):
            return self._read_map(cell, data_type)
        return _parse_scalar(cell, data_type)

    def _read_map(self, cell: Column, data_type: MapType) -> Column:
        """Parse a map sorted by key, dropping malformed keys and keeping the first entry per key."""

        def parse_entry(item: Column, position: Column) -> Column:
            key_value = F.split(item, re.escape(self.keys), 2)
            return F.struct(
                _parse_scalar(key_value[0], data_type.keyType).alias("key"),
                position.alias("place"),
                _parse_scalar(F.get(key_value, 1), data_type.valueType).alias("value"),
            )

        def deduplicate_keys(sorted_entries: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda e, i: ~e.key.eqNullSafe(F.get(sorted_entries, i - 1).key),
            )

        entries = F.transform(F.split(cell, re.escape(self.elements)), parse_entry)
        valid_entries = F.filter(entries, lambda e: e.key.isNotNull())
        unique_entries = let(F.sort_array(valid_entries), deduplicate_keys)
        return F.map_from_entries(
            F.transform(unique_entries, lambda e: e.dropFields("place"))
        )


def _parse_scalar(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, IntegralType):
        return text.to_integer(cell, data_type)
    if isinstance(data_type, NumericType):
        return text.to_number(cell, data_type)
    if isinstance(data_type, BooleanType):
        return text.to_boolean(cell)
    if isinstance(data_type, TimestampType):
        return dates.from_iso(cell)
    if isinstance(data_type, DateType):
        return dates.utc_day(dates.from_iso(cell))
    raise SettingsError(f"a cell cannot be read as {data_type.simpleString()}")
