"""Tests for text files, delimited files, bulk files and fan-out."""

import json
import random
from datetime import date

import pytest

from docsheaf import WriteOptions, save
from docsheaf.errors import RejectedRowError
from docsheaf.plans.exports import export_bulk, export_json, fan_out
from docsheaf.sources.bulk_files import BulkFormat, read_bulk_files
from docsheaf.sources.delimited import DelimitedFormat
from docsheaf.sources.lines import read_lines
from tests.helpers import create_df, create_json_documents, tuples, values


def test_line_numbers_increase_across_files_and_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    lines = [str(n) if n % 3 else "" for n in range(500)]
    (tmp_path / "a first.txt").write_text("".join(f"{line}\n" for line in lines[:100]))
    (tmp_path / "b.txt").write_text("".join(f"{line}\n" for line in lines[100:]))
    assert (
        values(read_lines(spark, tmp_path, numbered=True), "line", "line_no") == lines
    )


def test_delimited_load_keeps_last_line_per_id(spark, store, tmp_path):
    (tmp_path / "cells.txt").write_text(
        "1|old\n2|b|x;y|k=1.5;k=2|2024-01-02\n1|new\nx|c\n3|\n"
    )
    schema = (
        "id int, name string, tags array<string>, sizes map<string,double>, day date"
    )
    lines_df = read_lines(spark, tmp_path / "cells.txt", numbered=True)
    parsed_df = DelimitedFormat("|", ";", "=").parse(
        lines_df, schema, required=["name"]
    )
    save_result = save(
        store,
        parsed_df,
        "i/t",
        WriteOptions(id="id", order="line_no", on_reject="ignore"),
    )
    assert tuples(save_result.read(), "id", "name", "tags", "sizes", "day") == [
        (1, "new", None, None, None),
        (2, "b", ["x", "y"], [("k", 1.5)], date(2024, 1, 2)),
    ]
    assert tuples(save_result.rejected(), "_reason") == [("bad_id",), ("missing_name",)]


def test_json_lines_export_round_trips(spark, store, tmp_path):
    export_json(
        create_json_documents(spark, '{"id":\n1}', '{"id": "b", "n": 1.50}'),
        tmp_path / "export",
    )
    lines_df = read_lines(spark, tmp_path / "export")
    save_result = save(store, lines_df, "i/t", WriteOptions(json="line", id="id"))
    assert tuples(save_result.read(), "_id", "_source") == [
        ("1", '{"id": 1}'),
        ("b", '{"id": "b", "n": 1.50}'),
    ]


@pytest.mark.parametrize("in_order", [False, True])
def test_bulk_files_respect_entry_and_byte_limits(
    spark, store, tmp_path, set_conf, in_order
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    rng = random.Random(1)
    sizes = [5_000, *(rng.choice([0] * 20 + [200] * 8 + [900]) for _ in range(300))]
    payloads = [json.dumps({"text": "é" * size}, ensure_ascii=False) for size in sizes]
    df = create_json_documents(spark, *payloads).selectExpr("*", "bigint(n) AS _seq")
    bulk_format = BulkFormat(
        "create", max_entries=12, max_bytes=4_000, in_order=in_order
    )
    export_bulk(df, tmp_path / "bulk", store, bulk_format)

    ids = []
    for file in sorted((tmp_path / "bulk").glob("set=pairs*/part-*.txt")):
        *lines, trailing_bytes = file.read_bytes().split(b"\n")
        assert trailing_bytes == b"" and len(lines) % 2 == 0 and len(lines) <= 24
        assert file.stat().st_size <= 4_000 or len(lines) == 2
        ids += [int(json.loads(action)["create"]["_id"]) for action in lines[::2]]
    assert (ids if in_order else sorted(ids)) == list(range(len(payloads)))
    if in_order:
        assert (
            values(read_bulk_files(spark, tmp_path / "bulk", True), "body", "_seq")
            == payloads
        )
    else:
        assert [folder.name for folder in (tmp_path / "bulk").glob("*/")] == [
            "set=pairs"
        ]


def test_typed_documents_export_as_partial_updates(spark, store, tmp_path):
    df = create_df(spark, "_id string, n int", ("a", None))
    export_bulk(df, tmp_path / "bulk", store, BulkFormat("update"))
    assert tuples(read_bulk_files(spark, tmp_path / "bulk"), "action", "body") == [
        ('{"update":{"_id":"a"}}', '{"doc":{"n":null}}')
    ]


def test_bulk_export_aborts_on_or_quarantines_non_object_json(spark, store, tmp_path):
    df = create_json_documents(spark, "{}", "[]")
    with pytest.raises(RejectedRowError):
        export_bulk(df, tmp_path / "bulk", store)
    export_bulk(df, tmp_path / "bulk", store, on_reject="ignore")
    assert tuples(store.rejected(), "_id", "_reason") == [("1", "bad_json")]


def test_fan_out_fails_if_any_output_fails(spark, store):
    def failing_sink(_):
        raise ConnectionError("this output is down")

    with pytest.raises(ConnectionError):
        fan_out(spark.range(3), [lambda df: save(store, df, "i/t"), failing_sink])
