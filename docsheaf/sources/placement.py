"""Assignment of document IDs, shards and partition directory names within a store."""

from __future__ import annotations

from hashlib import sha256
from urllib.parse import quote_plus, unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.functions.columns import column_or_default
from docsheaf.resources import Resource

REJECTED_FOLDER = "rejected"

_MAX_FOLDER_NAME = 200


def assign_placement(documents: DataFrame, shards: dict[str, int]) -> DataFrame:
    """Fill in missing IDs and versions, and assign shards.

    Random IDs are generated after the last shuffle, so a retried task regenerates only the IDs
    in its own files and cannot collide with rows written by another task.
    """
    new_id = F.when(
        column_or_default(documents, "_reason", F.lit(None)).isNull(), F.uuid()
    )
    defaults = {
        "_id": new_id,
        "_version": F.lit(1).cast("long"),
        "_seq": F.expr("bigint(NULL)"),
    }
    with_defaults_df = documents.drop("_shard").withColumns(
        {
            name: column_or_default(documents, name, default)
            for name, default in defaults.items()
        }
    )
    if not shards:
        return with_defaults_df
    shard_counts = F.map_from_arrays(F.lit(list(shards)), F.lit(list(shards.values())))
    routing_key = column_or_default(
        documents, "_routing", column_or_default(documents, "_parent", F.col("_id"))
    )
    shard = F.pmod(
        F.xxhash64(routing_key), F.try_element_at(shard_counts, F.col("_index"))
    )
    return with_defaults_df.withColumn("_shard", shard.cast("int"))


def folder_name(documents: DataFrame) -> Column:
    """Build each document's directory name, ``index@type[@shard]``.

    Names are percent-encoded, with ``~`` in place of ``%``, to be safe on any file system. Those
    over the length limit are replaced by ``~@`` followed by their hash.
    """

    def encode_column(column_name: str) -> Column:
        escaped = F.replace(F.url_encode(column_name), F.lit("*"), F.lit("%2A"))
        return F.replace(escaped, F.lit("%"), F.lit("~"))

    name = F.concat(encode_column("_index"), F.lit("@"), encode_column("_type"))
    digest = F.concat(F.lit("~@"), F.sha2(name, 256))
    name = F.when(F.length(name) > _MAX_FOLDER_NAME, digest).otherwise(name)
    if "_shard" in documents.columns:
        name = F.concat_ws("@", name, "_shard")
    if "_reason" in documents.columns:
        name = F.when(F.isnull("_reason"), name).otherwise(REJECTED_FOLDER)
    return name


def resource_folder_name(resource: Resource) -> str:
    """Return the name that :func:`folder_name` produces for an unsharded resource."""
    encoded = (
        quote_plus(text).replace("~", "%7E").replace("%", "~") for text in resource
    )
    name = "@".join(encoded)
    return (
        f"~@{sha256(name.encode()).hexdigest()}"
        if len(name) > _MAX_FOLDER_NAME
        else name
    )


def parse_folder_name(name: str) -> tuple[Resource | None, str]:
    """Parse a directory name into its resource (None if hashed) and shard (empty if unsharded)."""
    index, type_name, *shard = name.split("@")
    decoded = (unquote_plus(text.replace("~", "%")) for text in (index, type_name))
    return None if index == "~" else Resource(*decoded), "".join(shard)
