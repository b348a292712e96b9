"""Jobs that profile schemaless documents and infer their mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsheaf.jobs.tables import (
    METADATA_COLUMN_MAPPING,
    alias_members,
    as_documents,
    log_documents,
    read_table,
    stored_documents,
)
from docsheaf.operators import estimates, mappings
from docsheaf.operators.audit import audit_fields
from docsheaf.operators.hits import filter_by_pattern


def infer_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of every resource with their observed value types and array depths."""
    fields = mappings.infer_mapping(stored_documents(spark, data_dir, spread=True))
    return fields.withColumnsRenamed(METADATA_COLUMN_MAPPING)


def estimate_field_shares(
    spark: SparkSession, data_dir: str, margin: float = 0.02
) -> DataFrame:
    """Estimate the fraction of log events that contain each field, using a sample."""
    return estimates.estimate_field_shares(
        log_documents(spark, data_dir), "line_id", margin
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting types within an alias, which would break a typed read."""
    documents = stored_documents(spark, data_dir, spread=True)
    conflicts = mappings.mapping_conflicts(documents, alias_members(spark, data_dir))
    return conflicts.withColumnRenamed("alias", "alias_name")


def audit_requested_fields(
    spark: SparkSession, data_dir: str, policy: str = "warn"
) -> DataFrame:
    """Validate the fields requested from each index, and suggest corrections for missing ones."""
    requests = as_documents(read_table(spark, data_dir, "field_requests"))
    audit = audit_fields(
        stored_documents(spark, data_dir, spread=True), requests, policy
    )
    return audit.withColumnsRenamed(METADATA_COLUMN_MAPPING)


def geo_format_estimate(
    spark: SparkSession, data_dir: str, margin: float = 0.05
) -> DataFrame:
    """Estimate the distribution of venue geo-point formats in each index, using a sample."""
    venues = filter_by_pattern(stored_documents(spark, data_dir), "_all/venue")
    distribution = estimates.estimate_point_formats(
        venues, "location", "doc_no", margin
    )
    return distribution.withColumnsRenamed(METADATA_COLUMN_MAPPING)
