"""Streaming jobs. Each ends when its input is exhausted, and resumes if given the same out_dir."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.documents import KEY_COLUMNS
from docsheaf.functions.columns import as_schema
from docsheaf.functions.json_values import parse_objects
from docsheaf.functions.text import empty_to_null
from docsheaf.jobs.tables import (
    ARTISTS,
    artist_documents,
    as_documents,
    metadata,
    open_store,
    stream_table,
)
from docsheaf.operators.hits import filter_by_pattern
from docsheaf.operators.rejects import restore_original_rows
from docsheaf.operators.relations import union_collections
from docsheaf.operators.routing import Route
from docsheaf.operators.scripts import Script, add, greatest
from docsheaf.operators.search import Field
from docsheaf.plans.loading import ReadOptions
from docsheaf.plans.write_options import WriteOptions
from docsheaf.sources.store import Store
from docsheaf.streaming.sinks import StoreSink, drain_to_parquet
from docsheaf.streaming.sources import stream_store

HOST_COUNTERS = """host_name string, n_lines bigint, n_bytes bigint, last_line_id bigint,
    last_seen timestamp"""


def stream_search_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = "me"
) -> DataFrame:
    """Stream media documents matching a prefix query on title, as raw JSON and parsed fields."""
    documents = as_documents(stream_table(spark, data_dir, "doc_store", spread=True))
    parsed, document = parse_objects(filter_by_pattern(documents, "media-*"))
    hits = parsed.filter(Field(document["title"].string).prefix(prefix)).select(
        *metadata(*KEY_COLUMNS),
        F.col("_source").alias("doc"),
        *(document[name].string.alias(name) for name in ("title", "state", "platform")),
    )
    return drain_to_parquet(hits, open_store(spark, out_dir).root)


def stream_append_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    flush_size: int = 1_000,
    flush_interval: str = "100 milliseconds",
) -> DataFrame:
    """Ingest raw log lines in batches bounded by flush size and flush interval."""
    store = open_store(spark, out_dir)
    lines = stream_table(spark, data_dir, "log_feed", spread=True)
    flush_options = {"flush_size": flush_size, "flush_interval": flush_interval}
    StoreSink(store, "logs/raw", flush_column="flush_id", **flush_options).drain(lines)
    schema = lines.withColumn("flush_id", F.lit("")).schema
    return store.read("logs/raw", expect=schema).select(*schema.names)


def stream_json_routed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append log payloads, routing each to an index by service and a type by level."""
    store = open_store(spark, out_dir)
    lines = stream_table(spark, data_dir, "log_feed", spread=True).select(
        "line_id", "payload"
    )
    options = WriteOptions(json="payload", numeric_names=False, on_reject="warn")
    StoreSink(store, "logs-{service}/{level}", options).drain(lines)
    stored = store.read("logs-*", expect="line_id bigint, _source string")
    return stored.select(
        "line_id", *metadata("_index", "_type"), F.col("_source").alias("doc")
    )


def stream_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert artist names and tags, handling late-arriving and duplicate updates."""
    store = open_store(spark, out_dir)
    artists = artist_documents(spark, data_dir)
    if not store.resources(ARTISTS):
        store.replace(ARTISTS, artists)
        store.create(ARTISTS, artists.schema)
    options = WriteOptions(
        "upsert",
        id="artist_id",
        order="seq",
        late=True,
        include=["artist_id", "artist_name", "tags"],
        on_reject="warn",
    )
    StoreSink(store, ARTISTS, options).drain(
        stream_table(spark, data_dir, "artist_updates")
    )
    return store.read(ARTISTS).select(
        "artist_id",
        "artist_name",
        "tags",
        "genre",
        "plays",
        F.col("_seq").alias("last_seq"),
    )


def stream_host_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count lines and bytes per host without double-counting after a restart."""
    store = open_store(spark, out_dir)
    host_counter_sink(store).drain(stream_table(spark, data_dir, "log_feed"))
    return host_counters(store)


def host_counter_sink(store: Store) -> StoreSink:
    """Create a sink that accumulates batches of log lines into one counter document per host."""

    def aggregate_by_host(lines: DataFrame) -> DataFrame:
        # Group null-host lines by line_id so that each is quarantined with its own id.
        null_host_key = F.when(F.isnull("host_name"), F.col("line_id")).alias("apart")
        totals = lines.groupBy("host_name", null_host_key).agg(
            F.count("*").alias("n_lines"),
            F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("n_bytes"),
            F.max("line_id").alias("last_line_id"),
            F.max("received_at").alias("last_seen"),
        )
        return totals.drop("apart")

    rules = {
        "n_lines": add,
        "n_bytes": add,
        "last_line_id": greatest,
        "last_seen": greatest,
    }
    script = Script(
        {name: rule(name) for name, rule in rules.items()},
        params={name: name for name in rules},
    )
    options = WriteOptions(
        "upsert", id="host_name", order="last_line_id", script=script, on_reject="warn"
    )
    return StoreSink(store, "hosts/counter", options, prepare=aggregate_by_host)


def host_counters(store: Store) -> DataFrame:
    """Read the current counters written by :func:`host_counter_sink`."""
    schema = as_schema(HOST_COUNTERS)
    return store.read("hosts/counter", expect=schema).select(*schema.names)


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Write valid patches and dead-letter invalid ones so that the stream keeps running."""
    store = open_store(spark, out_dir)
    patches = stream_table(spark, data_dir, "doc_patches", spread=True)
    reject_reason = F.when(empty_to_null(F.col("doc_id")).isNull(), "missing_id")
    options = WriteOptions(json="patch_json", on_reject=on_reject)
    StoreSink(store, "patches/passed", options).drain(
        patches.withColumn("_reason", reject_reason)
    )
    schema = "seq bigint, doc_id string, _source string"
    sink_outputs = {
        "output": store.read("patches/passed", expect=schema),
        "dead_letters": restore_original_rows(store.rejected(), schema),
    }
    return union_collections(sink_outputs, "sink").select(
        "seq",
        "sink",
        F.col("_reason").alias("reason"),
        "doc_id",
        F.col("_source").alias("patch_json"),
    )


def stream_copy_versioned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all documents into one index, replacing a document only with a higher version."""
    store = open_store(spark, out_dir)
    documents = as_documents(stream_table(spark, data_dir, "doc_store")).select(
        "_type",
        "_id",
        "_version",
        "doc_no",
        F.col("_index").alias("from_index"),
        "_source",
    )
    options = WriteOptions(
        id="_id", version="_version", order="doc_no", late=True, on_reject="warn"
    )
    StoreSink(store, Route(F.lit("merged"), F.col("_type")), options).drain(documents)
    return store.read("merged", expect=documents.schema).select(
        *metadata("_type", "_id", "_version"), "from_index", *metadata("_source")
    )


def relay_errors(store: Store, lines: DataFrame) -> DataFrame:
    """Merge a stream of log lines into per-service indices, then stream the errors to Parquet.

    The second stream reads only from the written store, so it never sees a superseded version.
    Both streams resume from their checkpoints. Returns the output of the second stream.
    """
    options = WriteOptions(
        json="payload",
        id="id",
        order="line_id",
        late=True,
        numeric_names=False,
        on_reject="warn",
    )
    StoreSink(store, "logs-{service}/event", options).drain(
        lines.select("line_id", "payload")
    )
    events = stream_store(store, "_all/event", expect="line_id bigint, _source string")
    read_options = ReadOptions(
        schema="level string",
        query=lambda fields: fields["level"].term("error"),
        json_field="doc",
    )
    hits = read_options.apply(events).select(
        *metadata("_index", "_id"), "line_id", "doc"
    )
    return drain_to_parquet(hits, store.root / "errors")
