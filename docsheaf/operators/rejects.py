"""Rejected row handling. Accepted and rejected rows share a DataFrame, so one pass writes both.

A row is rejected if its ``_reason`` is not null. ``_record`` then holds the original row as JSON,
and ``_found_version`` holds the conflicting version if the row failed a version check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docsheaf.documents import KEY_COLUMNS, REJECTION_COLUMNS, body_fields
from docsheaf.errors import RejectedRowError
from docsheaf.functions.columns import column, column_or_default
from docsheaf.functions.encoding import LOSSLESS_JSON

REJECT_POLICIES = ("abort", "warn", "ignore")
QUARANTINE_SCHEMA = """_index string, _type string, _id string, _seq bigint,
    _reason string, _record string, _found_version bigint"""


def reject(df: DataFrame, reason: Column) -> DataFrame:
    """Mark rows as rejected where ``reason`` is not null. Existing rejections take precedence."""
    body = F.struct(*(column(field.name) for field in body_fields(df)))
    record = F.when(F.isnotnull("_reason"), F.to_json(body, LOSSLESS_JSON))
    flagged_df = df.withColumn("_reason", column_or_default(df, "_reason", reason))
    return flagged_df.withColumn("_record", column_or_default(df, "_record", record))


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows without the rejection columns."""
    return df.filter(F.isnull("_reason")).drop(*REJECTION_COLUMNS)


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows with only the quarantine columns."""
    quarantine_cols = [
        name
        for name in (*KEY_COLUMNS, "_seq", *REJECTION_COLUMNS)
        if name in df.columns
    ]
    return df.filter(F.isnotnull("_reason")).select(*quarantine_cols)


def fail_on_rejected(df: DataFrame) -> None:
    """Raise ``RejectedRowError`` with a sample row if any row was rejected."""
    for row in filter_rejected(df).take(1):
        raise RejectedRowError(f"{row['_reason']}: {row['_record']:.500}")


def restore_original_rows(
    quarantine_df: DataFrame, schema: StructType | str
) -> DataFrame:
    """Restore the original rows from quarantine, with their ``_reason``, for inspection or replay."""
    record = F.from_json("_record", schema, LOSSLESS_JSON)
    return quarantine_df.select(record.alias("record"), "_reason").select(
        "record.*", "_reason"
    )
