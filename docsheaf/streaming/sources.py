"""Streaming sources for Parquet files and stored collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docsheaf.documents import empty_documents
from docsheaf.functions.columns import as_schema
from docsheaf.operators.relations import union_all
from docsheaf.sources.store import Selection, Store

# Caps the micro-batch size on a large backlog, which limits the work lost if the stream stops.
BATCH_BYTES_PER_CORE = 512 * 2**20


def stream_parquet(
    spark: SparkSession,
    path: object,
    schema: StructType | str,
    files_per_batch: int = 0,
) -> DataFrame:
    """Stream rows from a Parquet file, or from the files in a directory as they arrive."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    return _stream_parquet_paths(spark, parent or ".", [name], schema, files_per_batch)


def stream_store(
    store: Store,
    selection: Selection,
    files_per_batch: int = 0,
    expect: StructType | str | None = None,
) -> DataFrame:
    """Stream a single scan of the documents currently in a selection.

    This is not a change data feed. A resumed stream does pick up appended documents, but it
    rereads any resource that a keyed write has rewritten in the meantime.

    Args:
        expect: Treat a missing selection as empty, with these columns.
    """
    groups = store.folders_by_schema(store.parts(selection, must_exist=expect is None))
    groups = groups or [(empty_documents(store.spark, as_schema(expect)).schema, [])]
    return union_all(
        [
            _stream_parquet_paths(
                store.spark, store.root, folders, schema, files_per_batch
            )
            for schema, folders in groups
        ]
    )


def _stream_parquet_paths(
    spark: SparkSession,
    parent: object,
    names: list[str],
    schema: StructType | str,
    max_files: int,
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    # The file source accepts only one path, and rejects a single file unless it is given as a glob.
    glob_alternatives = ",".join(names) or "no-such-file"
    return reader.parquet(f"{parent}/{{{glob_alternatives}}}")
