"""Reporting jobs over application logs and bulk write logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.functions.columns import with_column_computed_once
from docsheaf.functions.dates import utc_day
from docsheaf.functions.json_values import parse_objects
from docsheaf.jobs.tables import (
    METADATA_COLUMN_MAPPING,
    log_documents,
    open_store,
    read_table,
)
from docsheaf.operators import bulk_replies
from docsheaf.operators.search import Field
from docsheaf.plans.saving import save


def bulk_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each document's logged result as accepted, retryable or fatal, with a reason.

    Malformed replies are quarantined.
    """
    replies = read_table(spark, data_dir, "bulk_replies")
    open_store(spark, out_dir).quarantine(bulk_replies.get_malformed_replies(replies))
    return bulk_replies.classify_entries(replies).withColumnsRenamed(
        METADATA_COLUMN_MAPPING
    )


def bulk_retry_outcomes(
    spark: SparkSession, data_dir: str, max_retries: int = bulk_replies.DEFAULT_RETRIES
) -> DataFrame:
    """Resolve each document's outcome across request retries to identify those never written."""
    replies = read_table(spark, data_dir, "bulk_replies")
    return bulk_replies.resolve_retry_outcomes(replies, max_retries).withColumnsRenamed(
        METADATA_COLUMN_MAPPING
    )


def write_job_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request, document, byte and time totals for each write job."""
    replies = read_table(spark, data_dir, "bulk_replies", spread=True)
    return bulk_replies.compute_write_stats(replies, by=["job_name"])


def log_error_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report timeouts and refused connections per host and day from each event's latest version."""
    lines, event = parse_objects(log_documents(spark, data_dir))
    message = event["message"].string
    is_hit = Field(event["level"].string).term("error") & Field(message).match(
        "timeout refused"
    )
    # Search before deduplicating by id to keep non-matching messages out of the shuffle.
    hit = F.when(
        is_hit,
        F.struct(event["service"].string.alias("service"), message.alias("text")),
    )
    line = F.struct(
        "line_id", "host_name", utc_day("received_at").alias("day"), hit.alias("hit")
    )
    latest_events = (
        with_column_computed_once(lines, "id", event["id"].identifier)
        .filter(F.col("id") != "")
        .select("id", line.alias("line"))
        .groupBy("id")
        .agg(F.max_by("line", "line.line_id").alias("line"))
        .select("line.*")
    )
    report = latest_events.groupBy("host_name", "day").agg(
        F.count("*").alias("n_events"),
        F.count("hit").alias("n_hits"),
        F.sort_array(F.collect_set("hit.service")).alias("services"),
        F.max_by("hit.text", F.when(F.isnotnull("hit"), F.col("line_id"))).alias(
            "last_message"
        ),
    )
    save_result = save(
        open_store(spark, out_dir), report, "reports/errors", mode="overwrite"
    )
    return save_result.read().select(*report.columns)
