"""Jobs that export documents as text files. Each reads its output back and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.documents import KEY_COLUMNS
from docsheaf.functions.dates import format_utc
from docsheaf.functions.json_values import parse_objects
from docsheaf.jobs.tables import (
    as_documents,
    metadata,
    open_store,
    read_table,
    stored_documents,
)
from docsheaf.operators.relations import union_collections
from docsheaf.operators.routing import Route
from docsheaf.operators.search import SearchFields
from docsheaf.plans.exports import export_bulk, export_json, fan_out
from docsheaf.plans.saving import save
from docsheaf.plans.write_options import WriteOptions
from docsheaf.sources.bulk_files import BulkFormat, read_bulk_files
from docsheaf.sources.delimited import DelimitedFormat
from docsheaf.sources.lines import read_json_lines, read_lines, write_json_lines


def write_fanout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write trips to three sinks: a keyed collection, JSON Lines and per-year resources."""
    store = open_store(spark, out_dir)
    trips = read_table(spark, data_dir, "trips")

    def write_collection(df: DataFrame) -> DataFrame:
        options = WriteOptions(id="trip_id", unique_ids=True, on_reject="warn")
        return save(store, df, "travel/trips", options).read()

    def write_json(df: DataFrame) -> DataFrame:
        write_json_lines(df, store.root / "export")
        return read_json_lines(spark, store.root / "export", df.schema)

    def write_by_year(df: DataFrame) -> DataFrame:
        year = F.coalesce(format_utc(F.col("trip_date"), "yyyy"), F.lit("undated"))
        return save(store, df, Route(F.lit("years"), year)).read()

    sinks = {
        "collection": write_collection,
        "json": write_json,
        "by_year": write_by_year,
    }
    results = dict(zip(sinks, fan_out(trips, sinks.values())))
    columns = ["sink", "trip_id", "reason", "trip_date", "stops"]
    return union_collections(results, "sink").select(*columns)


def export_search_delimited(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = "me"
) -> DataFrame:
    """Export id, name and links as TSV for artists with a name token starting with ``prefix``."""
    path = open_store(spark, out_dir).root / "export"
    artists = read_table(spark, data_dir, "artists")
    columns = ["artist_id", "artist_name", "links.url", "links.picture"]
    hits = artists.filter(SearchFields(artists)["artist_name"].prefix(prefix))
    hits.select(DelimitedFormat().format([F.col(name) for name in columns])).write.text(
        str(path)
    )
    artist_id = F.substring_index("line", "\t", 1).cast("long")
    return read_lines(spark, path).select(artist_id.alias("artist_id"), "line")


def export_json_with_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every stored document as a JSON line that embeds its key and version."""
    path = open_store(spark, out_dir).root / "export"
    export_json(
        stored_documents(spark, data_dir, spread=True), path, "_metadata", version=True
    )
    lines, line = parse_objects(read_lines(spark, path), "line")
    metadata_columns = {name: line["_metadata"][name].string for name in KEY_COLUMNS}
    metadata_columns["_version"] = line["_metadata"]["_version"].integer
    return lines.withColumns(metadata_columns).select(
        *metadata(*metadata_columns),
        F.array_size(F.map_keys(line.members)).alias("n_members"),
        F.col("line").alias("doc"),
    )


def bulk_export_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    operation: str = "index",
    max_entries: int = BulkFormat.max_entries,
    max_bytes: int = BulkFormat.max_bytes,
) -> DataFrame:
    """Export the stored documents and their metadata as size-limited bulk files."""
    store = open_store(spark, out_dir)
    documents = stored_documents(spark, data_dir).drop("_timestamp")
    bulk_format = BulkFormat(operation, max_entries, max_bytes)
    export_bulk(documents, store.root / "export", store, bulk_format, on_reject="warn")
    actions = F.from_json(
        "action", "map<string,struct<_index:string,_type:string,_id:string>>"
    )
    return (
        read_bulk_files(spark, store.root / "export")
        .select(F.inline(F.map_values(actions)), "*")
        .select(*metadata(*KEY_COLUMNS), "action", "body", "file_name")
    )


def bulk_export_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    operation: str = "upsert",
) -> DataFrame:
    """Export JSON patches as bulk files that preserve patch order when replayed by file name."""
    store = open_store(spark, out_dir)
    patches = as_documents(read_table(spark, data_dir, "doc_patches"))
    export_bulk(
        patches.withColumnsRenamed({"patch_json": "_source", "seq": "_seq"}),
        store.root / "export",
        store,
        BulkFormat(operation, retry_on_conflict=3, in_order=True),
        on_reject="warn",
    )
    entries = read_bulk_files(spark, store.root / "export", with_seq=True)
    return entries.select(
        F.col("_seq").alias("seq"), "action", "body", "file_name", "position"
    )
