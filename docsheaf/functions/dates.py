"""Date parsing and formatting for ISO 8601 strings and epoch milliseconds (years 1 to 9999).

All functions use UTC, regardless of the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from docsheaf.errors import SettingsError
from docsheaf.functions.text import full_match_or_null

# yyyy-MM-dd[THH:mm:ss[.fraction][Z|+HH:mm|-HH:mm]], with offsets of up to 18 hours.
ISO_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?)?"
)
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

DATE_TYPES = (DateType, TimestampType, TimestampNTZType)


def iso_to_millis(text: Column) -> Column:
    """Parse an ISO string to epoch milliseconds, or null if invalid. The zone defaults to UTC."""
    iso = full_match_or_null(text, ISO_PATTERN)
    with_time = F.regexp_replace(iso, r"\A.{10}\z", "$0T00:00:00")
    with_zone = F.regexp_replace(with_time, r"\A.{10}T[0-9:.]++\z", "$0Z")
    return F.unix_millis(with_zone.try_cast("timestamp"))


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the supported years."""
    return F.when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )


def from_iso(text: Column) -> Column:
    """Parse an ISO string to a timestamp truncated to milliseconds, or null if invalid."""
    return from_millis(iso_to_millis(text))


def to_instant(value: Column, data_type: DataType) -> Column:
    """Convert a typed value to a timestamp, treating DATE and TIMESTAMP_NTZ values as UTC."""
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, TimestampNTZType):
        since_epoch = value - F.lit("1970-01-01").cast(data_type)
        return F.timestamp_seconds(since_epoch.cast("decimal(20,6)"))
    if isinstance(data_type, DateType):
        return F.timestamp_seconds(F.unix_date(value).cast("long") * 86_400)
    if isinstance(data_type, IntegralType):
        return from_millis(value.cast("long"))
    if isinstance(data_type, StringType):
        return from_iso(value)
    raise SettingsError(
        f"a value of type {data_type.simpleString()} cannot be read as a date"
    )


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC using the given pattern."""
    # date_format always uses the session time zone; to_json is slower but accepts an explicit one.
    # The condition is constant-folded, so the optimizer keeps only one branch.
    options = {"timeZone": "UTC", "timestampFormat": pattern}
    formatted_via_json = F.get_json_object(
        F.to_json(F.struct(timestamp.alias("at")), options), "$.at"
    )
    session_is_utc = F.current_timezone().isin("UTC", "Etc/UTC")
    return F.when(session_is_utc, F.date_format(timestamp, pattern)).otherwise(
        formatted_via_json
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    millis = F.unix_millis(timestamp)
    midnight_millis = millis - F.pmod(millis, F.lit(86_400_000))
    return F.date_from_unix_date((midnight_millis / 86_400_000).cast("int"))


def to_iso(timestamp: Column) -> Column:
    """Format a timestamp as a UTC ISO string, including milliseconds only if nonzero."""
    text = format_utc(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return F.replace(text, F.lit(".000Z"), F.lit("Z"))


def to_spark_date_pattern(date_format: str) -> str:
    """Convert a user date format to a Spark pattern. ``YYYY`` is calendar year, not week year."""
    segments = date_format.split("'")
    segments[::2] = [unquoted.replace("Y", "y") for unquoted in segments[::2]]
    unknown_letters = set(re.findall("[A-Za-z]", "".join(segments[::2]))) - set(
        "yQMdDEaHhmsS"
    )
    if unknown_letters or len(segments) % 2 == 0:
        raise SettingsError(f"unsupported date format {date_format!r}")
    return "'".join(segments)
