"""Maintenance jobs for a JSON document store: reindex, truncate, auto-create control and expiry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from docsheaf.functions.coercion import Coercion
from docsheaf.functions.json_values import parse_objects
from docsheaf.jobs.tables import (
    as_documents,
    metadata,
    open_store,
    read_table,
    stored_documents,
)
from docsheaf.operators.hits import filter_by_pattern
from docsheaf.operators.lifetimes import is_expired, with_expiry
from docsheaf.operators.relations import union_all
from docsheaf.operators.routing import Route
from docsheaf.plans.saving import save
from docsheaf.plans.write_options import WriteOptions
from docsheaf.resources import ALL_INDICES, Resource
from docsheaf.runtime import run_concurrently
from docsheaf.sources.store import Store

RESOURCE_COLUMNS = ["_index", "_type"]


def reindex_collections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "media-*",
    target_index: str = "catalog",
) -> DataFrame:
    """Reindex in-stock documents from several indices into one, preserving their types and ids."""
    documents = filter_by_pattern(
        stored_documents(spark, data_dir, spread=True), source
    )
    parsed, document = parse_objects(documents)
    in_stock = parsed.filter(
        Coercion().read(document["in_stock"], BooleanType())
    ).select("_type", "_id", "doc_no", F.col("_index").alias("from_index"), "_source")
    target = Route(F.lit(target_index), F.col("_type"))
    options = WriteOptions(id="_id", order="doc_no", on_reject="warn")
    stored = save(open_store(spark, out_dir), in_stock, target, options).read()
    return stored.select(
        *metadata("_type", "_id"), "from_index", *metadata("_source", "_version")
    )


def truncate_resource(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resources: Sequence[str] = ("media-2024/book", "sessions/2", "media-2019/book"),
) -> DataFrame:
    """Truncate the given resources and report document counts per resource before and after."""
    store = open_store(spark, out_dir)
    store.replace(ALL_INDICES, stored_documents(spark, data_dir))
    counts_before = _count_by_resource(store, "n_before")
    store.truncate([Resource.parse(resource) for resource in resources])
    counts = counts_before.join(
        _count_by_resource(store, "n_after"), RESOURCE_COLUMNS, "left"
    ).fillna(0)
    return counts.select(*metadata(*RESOURCE_COLUMNS), "n_before", "n_after")


def write_without_auto_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the patches to their target resources, once with auto-create and once without."""
    root = open_store(spark, out_dir).root
    documents = stored_documents(spark, data_dir)
    patches = as_documents(read_table(spark, data_dir, "doc_patches")).select(
        *RESOURCE_COLUMNS, F.col("patch_json").alias("_source")
    )

    def append_and_report(auto_create: bool) -> DataFrame:
        store = open_store(spark, root / ("creating" if auto_create else "refusing"))
        store.replace(ALL_INDICES, documents)
        counts_before = _count_by_resource(store, "n_before")
        save(
            store,
            patches,
            Route.own(),
            WriteOptions(auto_create=auto_create, on_reject="warn"),
        )
        counts = (
            patches.select(*RESOURCE_COLUMNS)
            .distinct()
            .join(counts_before, RESOURCE_COLUMNS, "left")
            .join(_count_by_resource(store, "n_after"), RESOURCE_COLUMNS, "left")
            .fillna(0)
        )
        n_before = F.col("n_before")
        n_after = F.col("n_after")
        outcome = (
            F.when(n_before > 0, "appended")
            .when(n_after > 0, "created")
            .otherwise("refused")
        )
        return counts.select(
            F.lit(auto_create).alias("auto_create"),
            *metadata(*RESOURCE_COLUMNS),
            outcome.alias("outcome"),
            (n_after - n_before).alias("n_written"),
            n_after,
        )

    return union_all(
        run_concurrently(
            spark, [partial(append_and_report, True), partial(append_and_report, False)]
        )
    )


def expire_by_ttl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = "2025-01-15T00:00:00Z",
) -> DataFrame:
    """Write unexpired documents to the store and report every document's expiry time."""
    as_of_ts = datetime.fromisoformat(as_of)
    documents = stored_documents(spark, data_dir)
    open_store(spark, out_dir).replace(
        ALL_INDICES, documents.filter(~is_expired(as_of_ts))
    )
    return with_expiry(documents, as_of_ts).select(
        "doc_no", "ttl_ms", "expires_at", "status"
    )


def _count_by_resource(store: Store, count_col: str) -> DataFrame:
    return (
        store.read(missing_as_empty=True)
        .groupBy(*RESOURCE_COLUMNS)
        .agg(F.count("*").alias(count_col))
    )
