"""Write a corpus as compressed token ids in document order, and read it back.

A token folder contains ``shards/``, in the :mod:`docsheaf.llm.plane_shards` format, and the Parquet
table ``manifest/`` with one row per shard. Each task attempt uses unique file names, and Spark
commits manifest rows from only one successful attempt per task. A failed or retried task may
therefore leave orphan files behind, but cannot affect what is read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsheaf.errors import SettingsError, check_choice
from docsheaf.llm.batches import buffers_to_binary, run_offsets
from docsheaf.llm.frames import check_at_least, deduplicate_documents, texts_as_bytes
from docsheaf.llm.plane_shards import ShardLayout, ShardReader, ShardWriter
from docsheaf.llm.tokenizing import broadcast_tokenizer
from docsheaf.sources.locations import Location

_PLANE_BITS = {"byte": 8, "bit": 1}
_SHARD_SCHEMA = "file string, first_doc_id long, n_documents long, n_tokens long"
_READ_BATCH_TOKENS = 2**20


def write_token_files(
    docs: DataFrame,
    folder: object,
    tokenizer: object,
    end_id: int,
    planes: str = "byte",
    chunk_ids: int = 2**16,
    shard_tokens: int = 2**28,
    level: int = 3,
    specials_as_text: bool = False,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Texts are range-partitioned by ``doc_id`` in one shuffle; each task then tokenizes and writes
    its partition.

    Args:
        folder: Output directory. Must not already contain token files, and must be accessible to
            both Spark and ``pyarrow.fs`` from every executor.
        tokenizer: Path to a ``tokenizers`` JSON file. No special tokens are added.
        planes: ``"byte"`` or ``"bit"``.
        chunk_ids: Number of token ids per chunk, the unit of compression and random access.
        shard_tokens: Target number of tokens per file. Files roll over at document boundaries.
        level: Zstandard compression level.
        specials_as_text: Encode special token strings in the input as ordinary text.

    Null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` are dropped, and
    the rest are deduplicated by ``doc_id``, keeping the greatest text. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    check_choice("kind of planes", planes, _PLANE_BITS)
    check_at_least(1, chunk_ids=chunk_ids, shard_tokens=shard_tokens)
    tokenizer_bc = broadcast_tokenizer(
        docs.sparkSession, tokenizer, end_id, specials_as_text
    )
    target = Location(docs.sparkSession, folder)
    if (target / "manifest").exists():
        raise SettingsError(f"{folder} already holds token files")
    (target / "shards").make_folder()
    shards_uri = (target / "shards").uri()

    id_bits = tokenizer_bc.largest_id().bit_length()
    plane_bits = _PLANE_BITS[planes]
    layout = ShardLayout(chunk_ids, plane_bits, -(-id_bits // plane_bits))

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shards_dir = _resolve_filesystem(shards_uri)
        token_batches = tokenizer_bc.encode(batches)
        for first_batch in token_batches:
            file_name = f"from-{first_batch.doc_ids[0]}-{uuid.uuid4().hex}.planes"
            with file_system.open_output_stream(f"{shards_dir}/{file_name}") as file:
                writer = ShardWriter(file, layout, level)
                for tokens in chain([first_batch], token_batches):
                    writer.append(*tokens)
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "first_doc_id": first_batch.doc_ids[:1],
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                }
            )

    sorted_docs = texts_as_bytes(deduplicate_documents(docs)).orderBy("doc_id")
    # An unpartitioned window is safe here: it has one row per file, not per document.
    start = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col("n_tokens")
    manifest = sorted_docs.mapInArrow(write_shards, _SHARD_SCHEMA).withColumn(
        "start", start
    )
    manifest.write.parquet(str(target / "manifest"))


def read_manifest(spark: SparkSession, folder: object) -> DataFrame:
    """Read each shard's ``file``, ``first_doc_id``, ``n_documents``, ``n_tokens`` and ``start``."""
    return spark.read.parquet(str(Location(spark, folder) / "manifest"))


def read_token_files(spark: SparkSession, folder: object) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids``."""
    shards_uri = (Location(spark, folder) / "shards").uri()

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shards_dir = _resolve_filesystem(shards_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{shards_dir}/{shard['file']}") as file:
                yield from _iter_document_batches(ShardReader(file), shard["start"])

    manifest = read_manifest(spark, folder)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_document_batches(
    reader: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(run_offsets(reader.bounds[:-1] // _READ_BATCH_TOKENS)):
        offsets = reader.bounds[start : end + 1]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:end],
                "start": offsets[:-1] + shard_start,
                "n_tokens": np.diff(offsets),
                "ids": buffers_to_binary(
                    reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
