"""Parse and summarize logged replies to bulk write requests.

A reply log has one row per request: ``reply_id``, ``batch_id`` (shared by a request and its
retries), ``attempt`` (0-based), ``docs_sent``, ``bytes_sent``, ``took_ms`` and ``reply_json``.
The ``items`` of a reply hold one *entry* per document: ``{action: {"_id", "status", "error"}}``.
Rows are deduplicated by ``reply_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.documents import KEY_COLUMNS
from docsheaf.functions.columns import all_of, with_column_computed_once
from docsheaf.functions.json_values import PARSED_COLUMN, Json, parse_objects
from docsheaf.operators.rejects import reject

# Status codes and error text indicating that a document was rejected only due to server overload.
RETRYABLE_STATUSES = [429, 503]
OVERLOAD_ERROR_MARKER = "RejectedExecutionException"

DEFAULT_RETRIES = 3


def get_malformed_replies(replies: DataFrame) -> DataFrame:
    """Return replies that are not JSON objects as rejected rows."""
    parsed, reply = parse_objects(replies, "reply_json")
    malformed = (
        parsed.filter(~reply.is_object).drop(PARSED_COLUMN).dropDuplicates(["reply_id"])
    )
    return reject(malformed, F.lit("bad_json"))


def classify_entries(replies: DataFrame) -> DataFrame:
    """Return one row per entry with its ``outcome``: ``accepted``, ``retryable`` or ``fatal``."""
    entries, result = _explode_entries(replies)
    error = result["error"]
    entry_details = entries.select(
        "reply_id",
        "position",
        "action",
        result["_id"].string.alias("_id"),
        _status(result).alias("status"),
        _reason(error).alias("reason"),
        error.is_null.alias("is_accepted"),
    )
    outcome = _classify_outcome(F.col("is_accepted"), F.col("status"), F.col("reason"))
    return entry_details.withColumn("outcome", outcome).drop("is_accepted")


def resolve_retry_outcomes(
    replies: DataFrame, max_retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Return the final outcome and entry count (``n_tries``) for each document in each batch.

    The ``outcome`` comes from the document's latest entry. A document that is still retryable
    after ``max_retries`` retries is marked ``exhausted``.
    """
    entries, result = _explode_entries(replies)
    key = F.struct(*(result[name].string.alias(name) for name in KEY_COLUMNS))
    outcome = _classify_outcome(
        result["error"].is_null, _status(result), _reason(result["error"])
    )
    latest = F.max(F.struct("attempt", "reply_id", "position", "outcome"))
    is_exhausted = (latest["outcome"] == "retryable") & (
        latest["attempt"] >= max_retries
    )
    return (
        with_column_computed_once(entries, "key", key)
        .select(
            "batch_id",
            "key.*",
            "attempt",
            "reply_id",
            "position",
            outcome.alias("outcome"),
        )
        .filter(all_of(F.col(name).isNotNull() for name in KEY_COLUMNS))
        .groupBy("batch_id", *KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_tries"),
            latest["attempt"].alias("last_attempt"),
            F.when(is_exhausted, "exhausted")
            .otherwise(latest["outcome"])
            .alias("outcome"),
        )
    )


def compute_write_stats(replies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate request, document, byte and duration metrics per group.

    Includes overall totals, retry-only totals, bytes received and documents accepted.
    """
    parsed, reply = parse_objects(replies, "reply_json")

    def is_accepted(item: Column) -> Column:
        result = _item_result(item)
        return result.is_object & result["error"].is_null

    # A reply without an items field reports no errors, so all documents sent count as accepted.
    n_accepted = F.when(
        reply.is_object & ~reply["items"].is_present, F.col("docs_sent")
    ).otherwise(F.array_size(F.filter(_reply_items(reply), is_accepted)))
    # Compute per-reply metrics first to keep the JSON payload out of the deduplication shuffle.
    metrics = (
        parsed.withColumns(
            {"accepted": n_accepted, "received": F.octet_length("reply_json")}
        )
        .drop("reply_json", PARSED_COLUMN)
        .dropDuplicates(["reply_id"])
    )
    is_retry = F.col("attempt") > 0

    def sum_metric(name: str, condition: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    return metrics.groupBy(*by).agg(
        F.count("*").alias("bulk_total"),
        sum_metric("docs_sent").alias("docs_sent"),
        sum_metric("bytes_sent").alias("bytes_sent"),
        sum_metric("took_ms").alias("total_ms"),
        F.count_if(is_retry).alias("bulk_retries"),
        sum_metric("docs_sent", is_retry).alias("docs_retried"),
        sum_metric("bytes_sent", is_retry).alias("bytes_retried"),
        sum_metric("took_ms", is_retry).alias("retry_ms"),
        sum_metric("received").alias("bytes_received"),
        sum_metric("accepted").alias("docs_accepted"),
    )


def _reply_items(reply: Json) -> Column:
    return reply["items"].cast("array<map<string,variant>>")


def _item_result(item: Column) -> Json:
    """Return the value of an item's only member, or an absent value if it has none or several."""
    members = F.map_values(item)
    return Json(F.when(F.array_size(members) == 1, F.get(members, 0)))


def _explode_entries(replies: DataFrame) -> tuple[DataFrame, Json]:
    """Return one row per entry with its ``position`` and ``action``, plus its JSON result."""
    parsed, reply = parse_objects(replies.dropDuplicates(["reply_id"]), "reply_json")
    items = parsed.select(
        "reply_id",
        "batch_id",
        "attempt",
        F.posexplode(_reply_items(reply)).alias("position", "item"),
    )
    result = Json(F.col("result"))
    entries = (
        items.filter(F.array_size(F.map_keys("item")) == 1)
        .select("*", F.explode("item").alias("action", "result"))
        .filter(result.is_object)
    )
    return entries, result


def _reason(error: Json) -> Column:
    """Extract the error message.

    Prefers the error itself if it is a string, then the first root cause's reason, then the
    top-level reason with any ``caused_by`` reason appended.
    """
    top_level_reason = error["reason"].string
    return F.coalesce(
        error.string,
        error["root_cause"].item(0)["reason"].string,
        F.concat(top_level_reason, F.lit(";"), error.at("caused_by.reason").string),
        top_level_reason,
    )


def _status(result: Json) -> Column:
    return result["status"].integer.try_cast("int")


def _classify_outcome(is_accepted: Column, status: Column, message: Column) -> Column:
    is_retryable = status.isin(RETRYABLE_STATUSES) | message.contains(
        OVERLOAD_ERROR_MARKER
    )
    return (
        F.when(is_accepted, "accepted")
        .when(is_retryable, "retryable")
        .otherwise("fatal")
    )
