"""Streaming sinks with exactly-once semantics.

Spark commits a micro-batch to the checkpoint only after it is written, and replays uncommitted
batches on restart. The commit marker for a batch's documents and rejected rows is named after the
batch, so a replay of an already written batch is detected and skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docsheaf.operators.routing import Target
from docsheaf.plans.saving import save
from docsheaf.plans.write_options import WriteOptions
from docsheaf.resources import ResourceTemplate
from docsheaf.runtime import checkpoint_rows
from docsheaf.sources.locations import Location
from docsheaf.sources.store import Store


@dataclass(frozen=True)
class StoreSink:
    """Saves each micro-batch of a stream, with the same targets and options as a batch save.

    The reject policy controls how a failed record is handled: ``abort`` stops the stream, while
    ``warn`` and ``ignore`` send the record to the dead-letter table, :meth:`Store.rejected`.

    Attributes:
        name: Identifies the stream within the store. Restarting a sink with the same name
            resumes from its checkpoint.
        flush_interval: The trigger interval, such as ``"5 seconds"``. If omitted, the stream
            stops after writing the data that was available when it started.
        flush_size: The maximum number of documents a task buffers before flushing them to its file
            as one row group; 0 for no limit. All flushes in an interval are committed together.
        flush_column: Name of a column in which to store each record's flush ID.
        prepare: A transformation applied to each batch before saving, such as a pre-aggregation.
    """

    store: Store
    target: Target
    options: WriteOptions = WriteOptions()
    name: str = "stream"
    flush_interval: str | None = None
    flush_size: int = 0
    flush_column: str | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.target, str):
            ResourceTemplate.parse(self.target)

    @property
    def checkpoint(self) -> Location:
        return self.store.root / "streams" / self.name

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        writer = stream_df.writeStream.foreachBatch(self.write_batch)
        return _start_query(writer, self.checkpoint, self.flush_interval)

    def drain(self, stream_df: DataFrame) -> None:
        """Write all available records, including a final partial flush, then stop the query."""
        query = self.start(stream_df)
        try:
            if self.flush_interval:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            query.stop()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with each new checkpoint, so scope them by the checkpoint's query ID.
        query_id = json.loads((self.checkpoint / "metadata").read_text())["id"]
        commit_id = f"{query_id}-{batch_id}"
        if self.store.layout.is_committed(commit_id):
            return
        options = replace(
            self.options, flush_size=self.flush_size or self.options.flush_size
        )
        df = self.prepare(batch_df) if self.prepare else batch_df
        if self.prepare and options.reads_history:
            # This save reads its input several times, so checkpoint it to avoid recomputation.
            df = checkpoint_rows(df)
        if self.flush_column:
            df = df.withColumn(
                self.flush_column, _flush_name(commit_id, options.flush_size)
            )
        save(self.store, df, self.target, options, once_as=commit_id)


def drain_to_parquet(stream_df: DataFrame, folder: object) -> DataFrame:
    """Append available records to Parquet, resuming from the checkpoint, and return all output."""
    spark = stream_df.sparkSession
    folder = Location(spark, folder)
    writer = stream_df.writeStream.format("parquet").option(
        "path", str(folder / "rows")
    )
    _start_query(writer, folder / "checkpoint", None).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(str(folder / "rows"))


def _flush_name(commit_id: str, flush_size: int) -> Column:
    # The low 33 bits of monotonically_increasing_id() are the row number within the partition.
    flush_index = F.expr(
        f"monotonically_increasing_id() % {2**33} DIV {flush_size or 2**33}"
    )
    return F.concat_ws("-", F.lit(commit_id), F.spark_partition_id(), flush_index)


def _start_query(
    writer: DataStreamWriter, checkpoint: Location, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )
