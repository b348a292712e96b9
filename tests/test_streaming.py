"""Tests for stream restarts, batch replay and rejected record handling."""

import json
import logging
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docsheaf import Script, StoreSink, WriteOptions, save
from docsheaf.jobs.streams import relay_errors
from docsheaf.operators.scripts import add
from docsheaf.streaming.sources import stream_parquet
from tests.helpers import create_df, tuples

RECORD_SCHEMA = "seq bigint, id int, n bigint"


class FileStreamSource:
    """A file-based streaming source where each `deliver` call produces one micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        folder.mkdir()

    def deliver(self, *rows):
        df = create_df(self.spark, RECORD_SCHEMA, *rows).coalesce(1)
        df.write.mode("append").parquet(str(self.folder))

    def stream(self):
        return stream_parquet(self.spark, self.folder, RECORD_SCHEMA, files_per_batch=1)


class CrashingSink(StoreSink):
    def write_batch(self, batch_df, batch_id):
        super().write_batch(batch_df, batch_id)
        raise RuntimeError("crashed before the batch was acknowledged")


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed")


def test_replayed_batch_is_applied_exactly_once(store, feed):
    feed.deliver((1, 1, 10), (2, 1, 5), (3, None, 1))
    feed.deliver((4, 1, 100), (5, 2, 7), (6, None, 1))
    script = Script({"n": add("n")}, {"n": "n"})
    options = WriteOptions(
        "upsert", id="id", order="seq", script=script, on_reject="ignore"
    )
    with pytest.raises(StreamingQueryException, match="crashed"):
        CrashingSink(store, "i/t", options).drain(feed.stream())
    assert tuples(store.read(), "id", "n") == [(1, 15)]
    StoreSink(store, "i/t", options).drain(feed.stream())
    assert tuples(store.read(), "id", "n") == [(1, 115), (2, 7)]
    assert tuples(store.rejected(), "_seq") == [(3,), (6,)]


def test_stream_resumes_by_name_and_auto_creates_resources(store, feed):
    sink = StoreSink(store, "i/{id}")
    feed.deliver((1, 1, 0))
    sink.drain(feed.stream())
    feed.deliver((2, 2, 0))
    sink.drain(feed.stream())
    assert tuples(store.read(), "seq", "_type") == [(1, "1"), (2, "2")]
    replace(sink, name="another").drain(feed.stream())
    assert store.read().count() == 4


def test_stale_and_duplicate_upserts_are_ignored(store, feed):
    feed.deliver((5, 1, 50))
    feed.deliver((3, 1, 30), (5, 1, 50), (4, 2, 40))
    options = WriteOptions("upsert", id="id", order="seq", late=True)
    StoreSink(store, "i/t", options).drain(feed.stream())
    assert tuples(store.read(), "id", "n", "_version") == [(1, 50, 1), (2, 40, 1)]


def test_rejected_record_fails_stream_by_default(store, feed):
    feed.deliver((1, 1, 0), (2, None, 0))
    with pytest.raises(StreamingQueryException, match="missing_id"):
        StoreSink(store, "i/t", WriteOptions(id="id")).drain(feed.stream())
    assert store.resources() == []


@pytest.mark.parametrize("policy, warnings", [("warn", 1), ("ignore", 0)])
def test_warn_and_ignore_policies_store_dead_letters(
    store, feed, caplog, policy, warnings
):
    feed.deliver((1, 1, 0), (2, None, 0))
    with caplog.at_level(logging.WARNING, "docsheaf"):
        StoreSink(store, "i/t", WriteOptions(id="id", on_reject=policy)).drain(
            feed.stream()
        )
    assert len(caplog.records) == warnings
    assert store.read().count() == store.rejected().count() == 1


def test_partial_flush_is_written_on_flush_interval(store, feed):
    feed.deliver(*((seq, seq, 0) for seq in range(7)))
    flush_options = {"flush_interval": "100 milliseconds", "flush_size": 3}
    sink = StoreSink(store, "i/t", flush_column="flush", **flush_options)
    query = sink.start(feed.stream())
    deadline = time.monotonic() + 120
    try:
        while store.is_empty("i/t") and query.isActive and time.monotonic() < deadline:
            time.sleep(0.1)
        assert query.isActive
    finally:
        query.stop()
    (file,) = store.read().inputFiles()
    assert pq.read_metadata(file).num_row_groups == 3
    store.compact()
    assert tuples(store.read().groupBy("flush").count(), "count") == [(1,), (3,), (3,)]


def test_store_streams_only_latest_documents_after_keyed_streaming_writes(
    spark, store, tmp_path
):
    def make_log_row(line_id, doc_id, level):
        return line_id, json.dumps({"service": "shop", "id": doc_id, "level": level})

    schema = "line_id bigint, payload string"
    first_batch = [make_log_row(1, 1, "error"), make_log_row(4, 2, "ERROR")]
    second_batch = [make_log_row(3, 1, "ok"), make_log_row(2, 2, "ok")]
    for batch in (first_batch, second_batch):
        create_df(spark, schema, *batch).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in")
        )
    for _ in range(2):
        errors_df = relay_errors(
            store, stream_parquet(spark, tmp_path / "in", schema, 1)
        )
        assert tuples(errors_df) == [("logs-shop", "2", *first_batch[1])]
