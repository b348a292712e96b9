"""Jobs that join, cogroup, nest and roll up related collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.jobs.tables import (
    ARTISTS,
    artist_documents,
    metadata,
    open_store,
    read_table,
)
from docsheaf.operators.relations import cogroup, cogroup_in_pages, nest
from docsheaf.plans.loading import ReadOptions
from docsheaf.plans.saving import save
from docsheaf.plans.sql import SqlTables
from docsheaf.plans.write_options import WriteOptions
from docsheaf.sources.store import Store

LABELS = "music/label"

JOIN_ALBUMS_ARTISTS_SQL = """
    SELECT album_id, artist_id, artist_name, links.picture AS picture, title, release_year
    FROM (SELECT DISTINCT album_id, artist_id, title, release_year FROM album)
    JOIN artist USING (artist_id)
"""
OVERWRITE_WITH_ARTISTS_SQL = """
    INSERT OVERWRITE TABLE label
    SELECT 'artist', artist_id, artist_name FROM artist WHERE genre IS NOT NULL
"""
INSERT_RECENT_ALBUMS_SQL = """
    INSERT INTO label
    SELECT 'album', album_id, title FROM album WHERE release_year >= 2016
"""


def sql_join_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join albums to their artists using SQL."""
    with SqlTables(spark) as tables:
        tables.expose("artist", read_table(spark, data_dir, "artists"))
        tables.expose("album", read_table(spark, data_dir, "albums"))
        return tables.sql(JOIN_ALBUMS_ARTISTS_SQL)


def overwrite_labels(store: Store, artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Overwrite music/label with artist names and recent album titles using SQL."""
    store.create(LABELS, "kind string, source_id bigint, label string")
    with SqlTables(store.spark) as tables:
        tables.expose("artist", artists)
        tables.expose("album", albums)
        tables.attach("label", store, LABELS, ReadOptions(blank_as_null=False))
        tables.sql(OVERWRITE_WITH_ARTISTS_SQL)
        tables.sql(INSERT_RECENT_ALBUMS_SQL)
        return tables.sql("SELECT kind, source_id, label FROM label")


def cogroup_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup artists and albums into one row per artist, with all records from each side."""
    return cogroup(_read_artists_and_albums(spark, data_dir), "artist_id")


def cogroup_paged(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Cogroup artists and albums by artist, paginating large groups across multiple rows."""
    return cogroup_in_pages(
        _read_artists_and_albums(spark, data_dir), "artist_id", page_size
    )


def nest_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each order as one document with nested line items."""
    order_columns = ["o_orderkey", "o_custkey", "o_orderstatus"]
    orders = read_table(spark, data_dir, "orders").select(*order_columns)
    line_items = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("o_orderkey"),
        "l_linenumber",
        "l_partkey",
        "l_quantity",
        "l_extendedprice",
    )
    nested = nest(orders, line_items, "o_orderkey", "lines")
    options = WriteOptions(id="o_orderkey", unique_ids=True, on_reject="warn")
    stored = save(open_store(spark, out_dir), nested, "shop/order", options).read()
    n_lines = F.array_size("lines").cast("long")
    return stored.select(*order_columns, n_lines.alias("n_lines"), "lines")


def rollup_into_parents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Aggregate each artist's albums, and write the metrics to the artist as a partial update."""
    albums = read_table(spark, data_dir, "albums").filter(F.isnotnull("artist_id"))
    summaries = (
        albums.select("album_id", "artist_id", "title", "release_year")
        .distinct()
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("n_albums"),
            F.min("release_year").alias("first_year"),
            F.max_by("title", F.struct("release_year", "album_id")).alias(
                "latest_title"
            ),
        )
    )
    store = open_store(spark, out_dir)
    artists = artist_documents(spark, data_dir)
    options = WriteOptions(
        "update", id="artist_id", unique_ids=True, on_reject=on_reject
    )
    stored = save(
        store, summaries, ARTISTS, options, mode="overwrite", base=artists
    ).read()
    metrics = summaries.drop("artist_id").columns
    return stored.select(
        "artist_id", "artist_name", "genre", *metrics, *metadata("_version")
    )


def _read_artists_and_albums(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    artists, albums = (
        read_table(spark, data_dir, name) for name in ("artists", "albums")
    )
    return {
        "parents": artists.select("artist_id", "artist_name", "genre"),
        "children": albums.select("artist_id", "album_id", "title"),
    }
