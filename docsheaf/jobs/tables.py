"""Job input tables. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.resources import Resource
from docsheaf.runtime import new_work_folder
from docsheaf.sources.locations import Location
from docsheaf.sources.store import Store
from docsheaf.streaming.sources import stream_parquet

SCHEMAS = {
    "albums": """album_id bigint, artist_id bigint, title string, media_type string,
        category string, release_year int, price decimal(9,2), added_at timestamp,
        meta struct<id:string,routing:string,ttl:string,doc_version:bigint>""",
    "artist_lines": "line_no bigint, raw_line string",
    "artist_updates": """seq bigint, artist_id bigint, doc_version bigint, artist_name string,
        links struct<url:string,picture:string>, tags array<string>, plays bigint,
        sent_at timestamp""",
    "artists": """artist_id bigint, artist_name string, genre string,
        links struct<url:string,picture:string,feed:string>, tags array<string>, plays bigint,
        doc_version bigint""",
    "bulk_replies": """reply_id bigint, job_name string, batch_id bigint, attempt int,
        sent_at timestamp, docs_sent int, bytes_sent bigint, took_ms bigint, reply_json string""",
    "companies": """company_id bigint, company_name string, short_code string, founded date,
        audited_at timestamp, revenue decimal(18,2), logo binary,
        address struct<city:string,postcode:string,floors:int>,
        employees array<struct<full_name:string,salary:bigint,skills:array<string>>>""",
    "doc_patches": """seq bigint, index_name string, type_name string, doc_id string,
        patch_json string""",
    "doc_store": """doc_no bigint, index_name string, type_name string, doc_id string, shard int,
        doc_version bigint, parent_id string, routing string, ttl string, stamped_at timestamp,
        doc_json string""",
    "field_requests": "job_name string, index_name string, field_path string",
    "index_aliases": "alias_name string, index_name string",
    "log_feed": "line_id bigint, host_name string, received_at timestamp, payload string",
    "trips": """trip_id bigint, reason string, participants bigint, airport string, trip_tag string,
        trip_date timestamp, stops array<string>, fares array<bigint>, notes string""",
}

# Maps reserved document columns to their names in input tables and job results.
METADATA_COLUMN_MAPPING = {
    "_index": "index_name",
    "_type": "type_name",
    "_id": "doc_id",
    "_shard": "shard",
    "_version": "doc_version",
    "_version_type": "version_type",
    "_parent": "parent_id",
    "_routing": "routing",
    "_ttl": "ttl",
    "_timestamp": "stamped_at",
    "_source": "doc_json",
}

ARTISTS = Resource("radio", "artists")

_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 64 * 2**10


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table, using its declared schema if it has one.

    Args:
        spread: Repartition the table if it is too small for Spark to give each core a split. Use
            when parsing or tokenizing every row. Larger tables are never shuffled by this option.
    """
    location = Location(spark, data_dir) / f"{name}.parquet"
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(str(location))
    return _repartition_if_small(df, location) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table as a streaming DataFrame. See :func:`read_table`."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    df = stream_parquet(spark, location, SCHEMAS[name])
    return _repartition_if_small(df, location) if spread else df


def as_documents(df: DataFrame) -> DataFrame:
    """Rename a table's metadata columns to their reserved names."""
    return df.withColumnsRenamed(
        {name: reserved for reserved, name in METADATA_COLUMN_MAPPING.items()}
    )


def stored_documents(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the ``doc_store`` table as JSON documents."""
    return as_documents(read_table(spark, data_dir, "doc_store", spread))


def artist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``artists`` table as versioned documents for the radio/artists resource."""
    artists = as_documents(read_table(spark, data_dir, "artists"))
    return artists.withColumns(
        {**ARTISTS.columns(), "_id": F.col("artist_id").cast("string")}
    )


def log_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``log_feed`` table with its payloads in ``_source``, ready for parsing."""
    lines = read_table(spark, data_dir, "log_feed", spread=True)
    return lines.withColumnRenamed("payload", "_source")


def received_before(year: int) -> Column:
    """Return a predicate for log lines received before the start of ``year`` in UTC."""
    return F.col("received_at") < F.lit(f"{year}-01-01T00:00:00Z").cast("timestamp")


def alias_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``index_aliases`` table with columns ``alias`` and ``_index``."""
    return read_table(spark, data_dir, "index_aliases").toDF("alias", "_index")


def metadata(*reserved_names: str) -> list[Column]:
    """Return the given reserved columns aliased to their output names."""
    return [F.col(name).alias(METADATA_COLUMN_MAPPING[name]) for name in reserved_names]


def open_store(spark: SparkSession, out_dir: object | None) -> Store:
    """Open the store at ``out_dir``, defaulting to a new one in the cluster's shared directory."""
    return Store(spark, out_dir or new_work_folder(spark))


def _repartition_if_small(df: DataFrame, location: Location) -> DataFrame:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = location.size()
    n_partitions = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    is_small = size_bytes < n_cores * _MIN_SPLIT_BYTES / 2
    return (
        df.repartition(n_partitions, df.columns[0])
        if is_small and n_partitions > 1
        else df
    )
