"""Jobs that save typed tables as documents, with ids, routes and other metadata."""

from __future__ import annotations

from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.documents import body_fields
from docsheaf.errors import ResourceExistsError
from docsheaf.jobs.tables import metadata, open_store, read_table
from docsheaf.operators.relations import union_all
from docsheaf.operators.routing import Route
from docsheaf.operators.search import SearchFields
from docsheaf.plans.configured import ConfiguredJob
from docsheaf.plans.saving import SAVE_MODES, save
from docsheaf.plans.write_options import WriteOptions
from docsheaf.resources import Resource, resource_name
from docsheaf.runtime import run_concurrently

HARBOR_JOB = {
    "read": {
        "resource": "travel/trips",
        "query": {"field": "notes", "term": "harbor"},
        "filters": [
            {"field": "participants", "gte": 2},
            {"field": "trip_date", "exists": True},
        ],
        "fields": ["trip_id", "airport", "participants", "trip_date"],
        "blank_as_null": False,
    },
    "write": {
        "resource": "harbor/{trip_date:YYYY}",
        "id": "trip_id",
        "on_reject": "warn",
    },
}


def save_generated_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the albums twice without an id mapping, so every row becomes a new document."""
    store = open_store(spark, out_dir)
    albums = read_table(spark, data_dir, "albums")
    save(store, albums, "music/album")
    stored = save(store, albums, "music/album").read()
    return stored.select(*metadata("_id"), "album_id", "artist_id", "title", "added_at")


def save_routed_by_field(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Save each album to the type named by its media_type, without normalizing the value."""
    albums = read_table(spark, data_dir, "albums")
    options = WriteOptions(id="album_id", on_reject=on_reject)
    save_result = save(
        open_store(spark, out_dir), albums, "catalog/{media_type}", options
    )
    return save_result.read().select(
        "album_id", *metadata("_index", "_type"), "title", "release_year"
    )


def save_routed_by_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Append events to one resource per event type and day, and summarize each resource."""
    events = read_table(spark, data_dir, "events")
    target = "events-{event_type}/{ts:YYYY-MM-dd}"
    save_result = save(
        open_store(spark, out_dir), events, target, WriteOptions(on_reject=on_reject)
    )
    return (
        save_result.read()
        .groupBy(*metadata("_index", "_type"))
        .agg(
            F.count("*").alias("n_docs"),
            F.min("event_id").alias("min_event_id"),
            F.max("event_id").alias("max_event_id"),
        )
    )


def save_mapped_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Save companies with metadata from fields and constants, excluding id, city and salary."""
    options = WriteOptions(
        id="company_id",
        unique_ids=True,
        parent="<123>",
        routing="address.city",
        timestamp="audited_at",
        include=["company_*", "address.*", "employees.*"],
        exclude=["*_id", "*.salary", "address.city"],
        on_reject=on_reject,
    )
    companies = read_table(spark, data_dir, "companies")
    stored = save(
        open_store(spark, out_dir), companies, "registry/company", options
    ).read()
    body = F.struct(*(field.name for field in body_fields(stored)))
    return stored.select(
        *metadata("_id", "_parent", "_routing", "_timestamp"), body.alias("doc")
    )


def save_side_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save albums with a per-row metadata struct that overrides the mapped metadata."""
    side_metadata = (
        F.col("meta")
        .withField("version", F.col("meta.doc_version"))
        .dropFields("doc_version")
    )
    albums = read_table(spark, data_dir, "albums").withColumn("meta", side_metadata)
    options = WriteOptions(
        id="album_id",
        routing="category",
        ttl="<1d>",
        side_metadata="meta",
        order="album_id",
        redelivered=True,
        on_reject="warn",
    )
    stored = save(open_store(spark, out_dir), albums, "music/album", options).read()
    return stored.select(
        *metadata("_id", "_routing", "_ttl"),
        F.when(F.isnotnull("_version_type"), F.col("_version")).alias("doc_version"),
        *metadata("_version_type"),
        "album_id",
        "title",
    )


def save_parent_child(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 5
) -> DataFrame:
    """Save artists and their albums to one sharded index, co-locating children with parents."""
    store = open_store(spark, out_dir)
    store.set_shards("music", shards)
    artists = read_table(spark, data_dir, "artists")
    parent_options = WriteOptions(id="artist_id", unique_ids=True, on_reject="warn")
    albums = read_table(spark, data_dir, "albums").withColumn(
        "_reason", F.when(F.isnull("artist_id"), "missing_parent")
    )
    child_options = WriteOptions(
        id="album_id",
        parent="artist_id",
        routing=F.col("meta.routing"),
        exclude=["meta"],
        on_reject="warn",
    )
    save_parents = partial(save, store, artists, "music/artist", parent_options)
    save_children = partial(save, store, albums, "music/album", child_options)
    save_results = run_concurrently(spark, [save_parents, save_children])
    return union_all([result.read() for result in save_results]).select(
        *metadata("_type", "_id", "_parent"),
        F.coalesce("_routing", "_parent", "_id").alias("routing"),
        *metadata("_shard"),
    )


def custom_keys_and_routes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Save one album per artist and year to per-decade indices, using custom ids and routes."""
    artist_id = F.col("artist_id")
    year = F.col("release_year").cast("long")
    decade_route = Route(
        F.concat(F.lit("decade-"), year - F.pmod(year, F.lit(10))), F.lit("album")
    )
    options = WriteOptions(
        id=F.concat(artist_id, F.lit(":"), year),
        routing=artist_id,
        order="album_id",
        redelivered=True,
        on_reject=on_reject,
    )
    albums = read_table(spark, data_dir, "albums")
    stored = save(open_store(spark, out_dir), albums, decade_route, options).read()
    return stored.select(
        resource_name().alias("resource"),
        *metadata("_id", "_routing"),
        "album_id",
        "title",
        *metadata("_version"),
    )


def save_modes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save trips from 2024 onward in every save mode to missing, empty and populated targets.

    Populated targets are seeded with earlier trips. Returns each save's outcome and row counts.
    """
    store = open_store(spark, out_dir)
    trips = read_table(spark, data_dir, "trips")
    is_old = SearchFields(trips)["trip_date"].in_range(lt="2024-01-01")

    def run_save_case(start_state: str, mode: str) -> str:
        target = Resource(start_state, mode)
        if start_state != "absent":
            store.create(target, trips.schema)
        if start_state == "filled":
            save(store, trips.filter(is_old), target)
        try:
            return save(store, trips.filter(~is_old), target, mode=mode).outcome
        except ResourceExistsError:
            return "failed"

    cases = list(product(("absent", "empty", "filled"), SAVE_MODES))
    outcomes = run_concurrently(
        spark, [partial(run_save_case, *case) for case in cases]
    )
    table = pa.table([*zip(*cases), outcomes], ["start_state", "save_mode", "outcome"])
    report = spark.createDataFrame(table)
    counts = (
        store.read()
        .groupBy(
            F.col("_index").alias("start_state"), F.col("_type").alias("save_mode")
        )
        .agg(F.count_if(is_old).alias("n_old"), F.count_if(~is_old).alias("n_new"))
    )
    return report.join(counts, ["start_state", "save_mode"], "left").fillna(0)


def run_configured_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: dict = HARBOR_JOB,
) -> DataFrame:
    """Store the trips, then copy group trips that mention a harbor to yearly resources.

    The copy is defined entirely by ``settings``, like any job for ``python -m docsheaf run``.
    """
    job = ConfiguredJob.from_settings(settings)
    store = open_store(spark, out_dir)
    trips = read_table(spark, data_dir, "trips")
    options = WriteOptions(id="trip_id", unique_ids=True, on_reject="warn")
    store.create("travel/trips", trips.schema)
    save(store, trips, "travel/trips", options, mode="overwrite")
    stored = job.run(store).saved.read()
    return stored.select(
        resource_name().alias("resource"),
        *metadata("_id"),
        "airport",
        "participants",
        "trip_date",
    )
