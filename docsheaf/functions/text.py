"""Strict string parsing. Spark's built-in casts trim their input and accept many more formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

INTEGER_PATTERN = r"[+-]?[0-9]+"
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
BOOLEAN_PATTERN = r"[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null.

    Nulling invalid strings speeds up ``try_cast``, which throws and catches an exception for each.
    """
    return F.get(F.regexp_extract_all(text, F.lit(rf"\A(?:{pattern})\z"), 0), 0)


def to_integer(text: Column, data_type: DataType = LongType()) -> Column:
    """Parse optionally signed ASCII digits, returning null on invalid input or overflow."""
    return full_match_or_null(text, INTEGER_PATTERN).try_cast(data_type)


def to_number(text: Column, data_type: DataType = DoubleType()) -> Column:
    """Parse a strict JSON number literal, returning null on invalid input."""
    return full_match_or_null(text, JSON_NUMBER_PATTERN).try_cast(data_type)


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, returning null on invalid input."""
    return full_match_or_null(text, BOOLEAN_PATTERN).try_cast("boolean")


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or all whitespace. Non-breaking spaces do not count."""
    return is_full_match(text, r"\p{javaWhitespace}*+")


def is_json_whitespace(text: Column) -> Column:
    """Check whether the string contains only spaces, tabs and line breaks."""
    return is_full_match(text, r"[ \t\r\n]*+")


def blank_to_null(text: Column) -> Column:
    return F.when(~is_blank(text), text)


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def to_single_line(json_text: Column) -> Column:
    """Replace raw line breaks with spaces. In valid JSON they only occur between tokens."""
    without_carriage_returns = F.replace(json_text, F.lit("\r"), F.lit(" "))
    return F.replace(without_carriage_returns, F.lit("\n"), F.lit(" "))
