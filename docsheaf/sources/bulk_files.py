"""Read and write bulk files: pairs of action and body lines, each file sized for one request.

    {"index":{"_index":"media","_type":"book","_id":"7"}}
    {"title":"..."}

Each task batches its partition's documents into files under ``set=pairs*`` in the export
directory. The same pass writes ``set=rejected`` and, for ordered files, ``set=order``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.documents import KEY_COLUMNS, OPERATIONS
from docsheaf.errors import SettingsError, check_choice
from docsheaf.functions.columns import column_or_default
from docsheaf.functions.text import to_single_line
from docsheaf.operators.rejects import QUARANTINE_SCHEMA, filter_rejected
from docsheaf.sources.locations import Location

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark pads a task's per-directory file counter to three digits, so more would not sort by name.
_ORDERED_FILES_PER_FOLDER = 1_000


@dataclass(frozen=True)
class BulkFormat:
    """The operation and file size limits for a bulk export.

    Attributes:
        operation: ``index``, ``create``, ``update``, or ``upsert``, which is written as an update
            with ``doc_as_upsert`` set.
        max_entries: Maximum number of action/body pairs per file.
        max_bytes: Maximum bytes per file. A pair that exceeds the limit gets its own file.
        retry_on_conflict: How many times the receiver should retry an update on conflict.
        in_order: Make replay in file name order follow the documents' unique ``_seq``, and record
            the ``_seq`` of each pair in a sidecar table. Only ordered exports need a shuffle.
    """

    operation: str = "index"
    max_entries: int = 1_000
    max_bytes: int = 1_048_576
    retry_on_conflict: int = 0
    in_order: bool = False

    def __post_init__(self) -> None:
        check_choice("operation", self.operation, OPERATIONS)
        if self.max_entries < 1 or self.max_bytes < 1:
            raise SettingsError("the limits of a bulk file must be positive")

    @property
    def is_update(self) -> bool:
        return self.operation in ("update", "upsert")

    def files(self, documents: DataFrame) -> DataFrame:
        """Build each file's ``text``. Documents need a JSON object in ``_source`` or a ``_reason``."""
        pair = F.concat(self._action(documents), F.lit("\n"), self._body())
        rejection = F.to_json(F.struct(*filter_rejected(documents).columns))
        df = documents.select(
            F.when(F.isnull("_reason"), pair).alias("pair"),
            F.when(F.isnotnull("_reason"), rejection).alias("rejection"),
            *(["_seq"] if self.in_order else []),
        )
        build_files = partial(
            _batch_into_files, max_entries=self.max_entries, max_bytes=self.max_bytes
        )
        return df.mapInArrow(build_files, "set string, number long, text string")

    def write(self, documents: DataFrame, path: object) -> None:
        """Write the output of :meth:`files` to a new directory."""
        files = (
            self.files(documents).sortWithinPartitions("set", "number").drop("number")
        )
        files.write.partitionBy("set").option("maxRecordsPerFile", 1).text(str(path))

    def _action(self, documents: DataFrame) -> Column:
        string_cols = (*KEY_COLUMNS, "_parent", "_routing", "_ttl")
        fields = [F.col(name) for name in string_cols if name in documents.columns]
        if "_timestamp" in documents.columns:
            fields.append(F.unix_millis("_timestamp").alias("_timestamp"))
        if "_version" in documents.columns:
            type_or_default = column_or_default(
                documents, "_version_type", F.lit("external")
            )
            version_type = F.when(F.isnotnull("_version"), type_or_default)
            fields += [F.col("_version"), version_type.alias("_version_type")]
        if self.is_update and self.retry_on_conflict:
            fields.append(F.lit(self.retry_on_conflict).alias("_retry_on_conflict"))
        action = F.struct(*fields).alias("update" if self.is_update else self.operation)
        return F.to_json(F.struct(action), {"ignoreNullFields": "true"})

    def _body(self) -> Column:
        document = to_single_line(F.col("_source"))
        if not self.is_update:
            return document
        prefix = (
            '{"doc_as_upsert":true,"doc":' if self.operation == "upsert" else '{"doc":'
        )
        return F.concat(F.lit(prefix), document, F.lit("}"))


def read_bulk_files(
    spark: SparkSession, path: object, with_seq: bool = False
) -> DataFrame:
    """Read one row per pair: ``file_name``, zero-based ``position``, ``action`` and ``body``.

    Args:
        with_seq: Include the ``_seq`` of each pair. Requires files written with ``in_order``.
    """
    all_files = (
        spark.read.text(str(path), wholetext=True, recursiveFileLookup=True)
        .withColumn("file_name", F.substring_index("_metadata.file_path", "/", -2))
        .withColumn("set", F.regexp_extract("file_name", "set=(.*)/", 1))
    )
    pair_files = all_files.filter("set LIKE 'pairs%'").withColumn(
        "lines", F.split("value", "\n")
    )
    lines = F.col("lines")
    bodies = F.filter(lines, lambda _, i: i % 2 == 1)
    pairs = F.transform(
        bodies,
        lambda body, position: F.struct(
            position.alias("position"),
            lines[2 * position].alias("action"),
            body.alias("body"),
        ),
    )
    entries = pair_files.select("file_name", F.inline(pairs), "set")
    if not with_seq:
        return entries.drop("set")
    sidecar = F.from_json(
        "value", "set string, file_no bigint, seqs array<bigint>"
    ).alias("note")
    sidecars = (
        all_files.filter(F.col("set") == "order").select(sidecar).select("note.*")
    )
    seq_lookup = sidecars.select(
        "set", "file_no", F.posexplode("seqs").alias("position", "_seq")
    )
    return (
        entries.withColumn(
            "file_no", F.regexp_extract("file_name", r"c(\d+)\.txt$", 1).cast("long")
        )
        .join(seq_lookup, ["set", "file_no", "position"])
        .drop("set", "file_no")
    )


def read_bulk_rejects(spark: SparkSession, path: object) -> DataFrame | None:
    """Read the rows rejected by an export, or return None if there are none."""
    folder = Location(spark, path) / "set=rejected"
    return (
        spark.read.schema(QUARANTINE_SCHEMA).json(str(folder))
        if folder.exists()
        else None
    )


def _batch_into_files(
    batches: Iterable[pa.RecordBatch], max_entries: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, file_index = [], 0
    for batch in batches:
        if len(rejections := batch["rejection"].drop_null()):
            yield _file("rejected", file_index, rejections)
        pairs = pa.concat_batches([*pending, batch.filter(batch["pair"].is_valid())])
        offsets = np.append(
            0, np.cumsum(pc.binary_length(pairs["pair"]).to_numpy() + 1)
        )
        start = 0
        while True:
            byte_limit_end = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
            )
            end = min(max(int(byte_limit_end), start + 1), start + max_entries)
            if end >= len(pairs):
                break
            yield from _build_pair_file(file_index, pairs[start:end])
            start, file_index = end, file_index + 1
        pending = [pairs[start:]] if start < len(pairs) else []
    for remainder in pending:
        yield from _build_pair_file(file_index, remainder)


def _build_pair_file(
    file_index: int, pairs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    set_name = "pairs"
    if "_seq" in pairs.column_names:
        folder_no, file_no = divmod(file_index, _ORDERED_FILES_PER_FOLDER)
        set_name = f"pairs-{TaskContext.get().partitionId():07d}-{folder_no:06d}"
        sidecar = {
            "set": set_name,
            "file_no": file_no,
            "seqs": pairs["_seq"].to_pylist(),
        }
        yield _file("order", file_index, pa.array([json.dumps(sidecar)]))
    yield _file(set_name, file_index, pairs["pair"])


def _file(set_name: str, file_index: int, lines: pa.Array) -> pa.RecordBatch:
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")
    return pa.record_batch({"set": [set_name], "number": [file_index], "text": text})
