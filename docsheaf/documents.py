"""Schema conventions for document DataFrames.

Each row is a document. Reserved columns hold its metadata and the remaining columns form its body.
Schemaless documents store their raw JSON in the body column ``_source``.

=================  =========  ==========================================================
``_index``         string     with ``_type``, identifies the document's resource
``_type``          string
``_id``            string     unique within the resource
``_version``       bigint     incremented on each write, unless supplied by the writer
``_version_type``  string     how a supplied version is compared
``_seq``           bigint     ordering value of the last write to change the document
``_parent``        string     parent document ID
``_routing``       string     routing key that determines the shard
``_shard``         int
``_ttl``           string     time to live, such as ``90m``
``_timestamp``     timestamp  start of the TTL period
=================  =========  ==========================================================

Incoming rows ("writes") may also include ``_params`` (update script parameters) and the rejection
columns; see :mod:`docsheaf.operators.rejects`. During a read, ``_whole`` may hold the document's
full JSON alongside its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from docsheaf.errors import TypeConflictError

KEY_COLUMNS = ["_index", "_type", "_id"]
OPTIONAL_METADATA_COLUMNS = [
    "_version_type",
    "_parent",
    "_routing",
    "_shard",
    "_ttl",
    "_timestamp",
]
REJECTION_COLUMNS = ["_reason", "_record", "_found_version"]
RESERVED_COLUMNS = [
    *KEY_COLUMNS,
    "_version",
    "_seq",
    *OPTIONAL_METADATA_COLUMNS,
    *REJECTION_COLUMNS,
    "_params",
    "_whole",
]

# Spark sorts on an 8-byte prefix of the first key column and compares full rows on ties.
# Names and IDs share long prefixes, so sort keys start with a hash to reduce ties.
HASHED_KEY_COLUMNS = ["_hash", *KEY_COLUMNS]

# Temporary columns used during writes. Document bodies must not use these names.
WORKING_COLUMNS = frozenset(
    """_address _apart _at _count _elements _folder _hash _is_write _patches _slice _step _through
    _winner""".split()
)

OPERATIONS = ("index", "create", "update", "upsert")


def body_fields(documents: DataFrame) -> list[StructField]:
    """Return the schema fields of the document body, excluding reserved columns."""
    return [field for field in documents.schema if field.name not in RESERVED_COLUMNS]


def reserved_columns(documents: DataFrame) -> list[str]:
    """Return the names of the reserved columns present in the DataFrame."""
    return [name for name in documents.columns if name in RESERVED_COLUMNS]


def check_same_document_format(
    stored_schema: StructType, incoming_schema: StructType
) -> None:
    """Reject mixing typed and JSON documents in a resource, as reads cannot distinguish them."""
    if ("_source" in stored_schema.names) != ("_source" in incoming_schema.names):
        raise TypeConflictError(
            "one resource cannot hold both typed and JSON documents"
        )


def with_key_hash(documents: DataFrame) -> DataFrame:
    """Add ``_hash``, the key hash used as the first column of ``HASHED_KEY_COLUMNS``."""
    return documents.withColumn("_hash", F.xxhash64(*KEY_COLUMNS))


def empty_documents(spark: SparkSession, schema: StructType | None = None) -> DataFrame:
    """Return an empty DataFrame with the required metadata columns and any ``schema`` columns.

    The optimizer recognizes it as an empty relation and prunes joins and unions involving it.
    """
    column_types = dict.fromkeys(KEY_COLUMNS, StringType()) | dict.fromkeys(
        ["_version", "_seq"], LongType()
    )
    column_types |= {field.name: field.dataType for field in schema or []}
    null_columns = [
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    return spark.range(1).select(*null_columns).limit(0)
