"""Document time to live (TTL). A document expires at ``_timestamp`` plus ``_ttl``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.errors import SettingsError
from docsheaf.functions.text import to_integer

# Milliseconds per TTL unit. A TTL without a unit is in milliseconds.
UNIT_MILLIS = {
    "ms": 1,
    "s": 1_000,
    "m": 60_000,
    "h": 3_600_000,
    "d": 86_400_000,
    "w": 604_800_000,
}
MAX_TTL_MILLIS = 10**14

_TTL = rf"\A([0-9]+)(?:(?:\.([0-9]+))?({'|'.join(UNIT_MILLIS)}))?\z"


def ttl_millis(ttl: Column) -> Column:
    """Parse a TTL such as ``1.5d`` to milliseconds, rounded down; null if invalid or too large."""
    integer_part, fraction, unit_name = (
        F.regexp_extract(ttl, _TTL, group) for group in (1, 2, 3)
    )
    unit_lookup = F.map_from_arrays(
        F.lit(["", *UNIT_MILLIS]), F.lit([1, *UNIT_MILLIS.values()])
    )
    unit_millis = unit_lookup[unit_name].cast("long")
    # Long multiplication from the least significant digit is exact for fractions of any length.
    digits = F.regexp_extract_all(F.reverse(fraction), F.lit("."), 0)
    fraction_millis = F.aggregate(
        digits,
        F.lit(0).cast("long"),
        lambda carry, digit: F.floor((digit.cast("long") * unit_millis + carry) / 10),
    )
    millis = F.try_add(
        F.try_multiply(to_integer(integer_part), unit_millis), fraction_millis
    )
    return F.when(millis <= MAX_TTL_MILLIS, millis)


def with_expiry(documents: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``ttl_ms``, ``expires_at`` and ``status`` as of a given time.

    The status is ``live``, ``expired``, ``permanent`` if the TTL or timestamp is missing, or
    ``invalid`` if the TTL cannot be parsed.
    """
    ttl = F.col("_ttl")
    ttl_ms = F.col("ttl_ms")
    expires_at = F.col("expires_at")
    status = (
        F.when(ttl.isNotNull() & ttl_ms.isNull(), "invalid")
        .when(expires_at.isNull(), "permanent")
        .when(expires_at <= _timestamp_literal(as_of), "expired")
        .otherwise("live")
    )
    return (
        documents.withColumn("ttl_ms", ttl_millis(ttl))
        .withColumn("expires_at", _expiry_timestamp(ttl_ms))
        .withColumn("status", status)
    )


def is_expired(as_of: datetime) -> Column:
    """Return whether a document expired at or before ``as_of``. The result is never null."""
    return (
        _expiry_timestamp(ttl_millis(F.col("_ttl"))) <= _timestamp_literal(as_of)
    ).eqNullSafe(True)


def _expiry_timestamp(ttl_ms: Column) -> Column:
    return F.timestamp_micros(F.unix_micros("_timestamp") + ttl_ms * 1_000)


def _timestamp_literal(as_of: datetime) -> Column:
    if as_of.tzinfo is None:
        raise SettingsError("the as-of time needs a time zone")
    return F.lit(as_of)
