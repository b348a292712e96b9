"""Jobs that read stored documents: by pattern, by alias, typed, untyped, limited and sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from docsheaf.documents import KEY_COLUMNS
from docsheaf.functions.coercion import Coercion
from docsheaf.functions.columns import any_of
from docsheaf.jobs.tables import (
    alias_members,
    artist_documents,
    metadata,
    read_table,
    stored_documents,
)
from docsheaf.operators import hits, relations
from docsheaf.operators.discovery import Discovery
from docsheaf.operators.fields import Converters, FieldNames, convert_values
from docsheaf.operators.json_reads import read_typed, top_level_fields
from docsheaf.operators.search import SearchFields, multi_search
from docsheaf.plans.loading import ReadOptions
from docsheaf.resources import ALL_INDICES, ResourcePattern

MEDIA_SCHEMA = """title string, year bigint, price double, in_stock boolean, state string,
    edition string, maker struct<name:string,address:struct<city:string,state:string>>"""
STORE_DISCOVERY = Discovery(
    arrays={"tags": 1, "ratings": 1, "scores": 2},
    geo={"location": "point", "area": "shape"},
    maps=["extra"],
    misfits_as="misfits",
)
READ_PATTERNS = (
    "media-2023,media-2024/book",
    "media-*/game",
    "_all/venue",
    "sessions",
    "media-20*,media-2024/book,music",
)
CANDIDATE_RESOURCES = (
    "media-2024/book",
    "media-2024/review",
    "media-2024/film",
    "media-2019/book",
    "Media-2024/book",
    "sessions/02",
)


def read_discovered_schema(
    spark: SparkSession,
    data_dir: str,
    resource: str = ALL_INDICES,
    discovery: Discovery = STORE_DISCOVERY,
) -> DataFrame:
    """Read JSON documents as typed, nested rows, with a schema inferred from all of them.

    Each field gets its most common type. Mismatched values go to ``misfits`` as path and JSON.
    Objects with dynamic keys are returned as maps from key to JSON text.
    """
    selected = hits.filter_by_pattern(
        stored_documents(spark, data_dir, spread=True), resource
    )
    typed = discovery.read(selected.select(*metadata(*KEY_COLUMNS), "_source"))
    return convert_values(typed, Converters(by_type={VariantType: F.to_json}))


def read_declared_schema(
    spark: SparkSession, data_dir: str, schema: str = MEDIA_SCHEMA
) -> DataFrame:
    """Read every document with an explicit schema; missing and incompatible values become null."""
    documents = stored_documents(spark, data_dir, spread=True).select(
        "doc_no", "_source"
    )
    return read_typed(documents, schema, coercion=Coercion(blank_as_null=False))


def read_keyed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents without a schema, as one self-describing row per top-level field."""
    documents = stored_documents(spark, data_dir, spread=True)
    return top_level_fields(documents.select(*metadata(*KEY_COLUMNS), "_source"))


def read_projected_fields(
    spark: SparkSession, data_dir: str, tag: str = "live"
) -> DataFrame:
    """Read a flat projection of the artists with ``tag``, pruning unused columns from the scan."""
    options = ReadOptions(
        query=lambda fields: fields["tags"].term(tag),
        keywords=["tags"],
        fields=["name", "picture", "plays"],
        names=FieldNames({"name": "artist_name", "picture": "links.picture"}),
        blank_as_null=False,
    )
    matches = options.apply(artist_documents(spark, data_dir))
    return matches.select(*metadata("_id"), *options.fields)


def read_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed artists as (id, JSON) pairs with embedded metadata."""
    pairs = hits.as_json(artist_documents(spark, data_dir), "_metadata", version=True)
    return pairs.select(*metadata("_id", "_source"))


def read_index_patterns(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = READ_PATTERNS
) -> DataFrame:
    """List the documents matching each resource pattern in a single scan."""
    predicates = {
        pattern: ResourcePattern.parse(pattern).condition() for pattern in patterns
    }
    documents = stored_documents(spark, data_dir).filter(any_of(predicates.values()))
    matches = multi_search(documents, predicates, "pattern")
    return matches.select("pattern", *metadata(*KEY_COLUMNS, "_version"))


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that each alias resolves to."""
    df = hits.expand_aliases(
        stored_documents(spark, data_dir), alias_members(spark, data_dir)
    )
    return df.select(
        F.col("alias").alias("alias_name"), *metadata(*KEY_COLUMNS, "_version")
    )


def read_with_metadata(
    spark: SparkSession, data_dir: str, field: str = "_metadata", version: bool = True
) -> DataFrame:
    """Read the title of every document together with a map of its metadata."""
    documents = stored_documents(spark, data_dir, spread=True)
    typed = read_typed(
        documents, "title string", coercion=Coercion(blank_as_null=False)
    )
    return hits.with_metadata(typed, field, version).select("doc_no", "title", field)


def read_missing_resources(
    spark: SparkSession,
    data_dir: str,
    resources: Sequence[str] = CANDIDATE_RESOURCES,
    missing_as_empty: bool = True,
) -> DataFrame:
    """Count the documents and child documents in resources that may not exist."""
    documents = stored_documents(spark, data_dir)
    return hits.resource_counts(
        documents, resources, F.isnotnull("_parent"), missing_as_empty
    )


def union_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union artists, their updates and their albums into one collection with a merged schema."""
    names = ("artists", "artist_updates", "albums")
    collections = {name: read_table(spark, data_dir, name) for name in names}
    merged = relations.union_collections(collections)
    shared_columns = [
        "collection",
        "artist_id",
        "artist_name",
        "links",
        "tags",
        "doc_version",
    ]
    return merged.select(*shared_columns, "seq", "album_id", "title")


def limit_per_shard(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Preview a store by returning the first ``limit`` documents of each shard."""
    preview = hits.limit_per_shard(stored_documents(spark, data_dir), limit, ["doc_no"])
    return preview.select(
        *metadata("_index", "_shard"), "position", "doc_no", *metadata("_type", "_id")
    )


def top_sorted_hits(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Return the top ``size`` industry trips by participants, then trip date, both descending."""
    trips = read_table(spark, data_dir, "trips")
    matches = trips.filter(SearchFields(trips)["reason"].term("industry"))
    sort_keys = [
        F.desc_nulls_last("participants"),
        F.desc_nulls_last("trip_date"),
        "trip_id",
    ]
    top_trips = hits.top_hits(matches, sort_keys, size)
    return top_trips.select(
        "position", "trip_id", "participants", "trip_date", "airport"
    )
