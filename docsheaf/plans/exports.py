"""Export documents to sinks outside a store. Exports go to new directories and never overwrite."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsheaf.errors import check_choice
from docsheaf.functions.columns import first_matching_label
from docsheaf.functions.json_values import PARSED_COLUMN, parse_objects
from docsheaf.operators.hits import as_json
from docsheaf.operators.rejects import REJECT_POLICIES, fail_on_rejected, reject
from docsheaf.plans.saving import report_rejects
from docsheaf.runtime import Result, cached, run_concurrently
from docsheaf.sources.bulk_files import BulkFormat, read_bulk_rejects
from docsheaf.sources.store import Store


def fan_out(
    df: DataFrame, sinks: Iterable[Callable[[DataFrame], Result]]
) -> list[Result]:
    """Compute ``df`` once and write it to all sinks concurrently. Fails if any sink fails."""
    with cached(df):
        return run_concurrently(df.sparkSession, [partial(sink, df) for sink in sinks])


def export_json(
    documents: DataFrame,
    path: object,
    metadata_field: str | None = None,
    version: bool = False,
) -> None:
    """Write documents as JSON Lines, embedding their metadata in ``metadata_field`` if given."""
    as_json(documents, metadata_field, version).select("_source").write.text(str(path))


def export_bulk(
    documents: DataFrame,
    path: object,
    store: Store,
    bulk_format: BulkFormat = BulkFormat(),
    on_reject: str = "abort",
) -> None:
    """Write typed or JSON documents as bulk files, including all their metadata columns.

    Documents that are not JSON objects and updates without an id are rejected.

    Args:
        store: The store where rejected documents are quarantined.
    """
    check_choice("reject policy", on_reject, REJECT_POLICIES)
    checks = [("missing_id", F.col("_id").isNull())] if bulk_format.is_update else []
    if bulk_format.in_order:
        documents = documents.repartitionByRange("_seq").sortWithinPartitions("_seq")
    if "_source" in documents.columns:
        documents, parsed = parse_objects(documents)
        checks.append(("bad_json", ~parsed.is_object))
    else:
        documents = as_json(documents)
    validated = documents.withColumn("_reason", first_matching_label(checks)).drop(
        PARSED_COLUMN
    )
    validated = reject(validated, F.col("_reason"))
    if on_reject == "abort":
        fail_on_rejected(validated)
    bulk_format.write(validated, path)
    if (rejected := read_bulk_rejects(store.spark, path)) is not None:
        report_rejects(store, store.quarantine(rejected), on_reject)
