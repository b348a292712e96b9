"""Helpers for building Column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return an existing schema unchanged."""
    return DataType.fromDDL(schema) if isinstance(schema, str) else schema


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Reference a top-level column by its exact name, even if the name contains dots."""
    return F.col(quote_identifier(name)) if isinstance(name, str) else name


def column_or_default(df: DataFrame, name: str, default: Column) -> Column:
    """Return the column's value, or ``default`` if it is null or the column does not exist."""
    return F.coalesce(column(name), default) if name in df.columns else default


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def first_matching_label(checks: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    labels = [F.when(condition, label) for label, condition in checks]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def all_matching_labels(checks: Iterable[tuple[str, Column]]) -> Column:
    """Return the labels of all true conditions, in input order."""
    labels = [F.when(condition, label) for label, condition in checks]
    return F.array_compact(F.array(*labels).cast("array<string>"))


def array_or_empty(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression at each
    reference. It cannot do this with generator output, so exploding a single-element array blocks
    the pushdown without changing the row count.
    """
    return df.withColumn(name, F.explode(F.array(value)))
