"""Tests for write routing, metadata, rejected rows and save modes."""

import logging
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docsheaf import Resource, Script, WriteOptions, save
from docsheaf.errors import (
    MissingResourceError,
    RejectedRowError,
    SettingsError,
    TypeConflictError,
)
from docsheaf.operators.fields import Converters, FieldNames
from docsheaf.operators.rejects import restore_original_rows
from docsheaf.operators.scripts import add
from tests.helpers import create_df, tuples

ROW_SCHEMA = "id int, kind string"


@pytest.mark.parametrize(
    "target",
    [
        "",
        "index",
        "a/b/c",
        "/t",
        "i/",
        "a,b/t",
        "a*/t",
        "_all/t",
        "i/{kind",
        "i/{}",
        "i/{kind:}",
    ]
    + ["i/{{kind}}", "i/{unknown}", "i/{kind.below}", "i/{id:YYYY-ww}"],
)
def test_invalid_target_raises(spark, store, target):
    with pytest.raises(SettingsError):
        save(store, create_df(spark, ROW_SCHEMA, (1, "a")), target)


@pytest.mark.parametrize(
    "options",
    [
        {"operation": "delete"},
        {"operation": "update"},
        {"operation": "upsert"},
        {"id": "id", "version": "id", "version_type": "newest"},
        {"version": "id"},
        {"on_reject": "drop"},
        {"id": "id", "redelivered": True},
        {"id": "id", "script": Script({"n": add("n")}, {"n": "id"})},
        {
            "operation": "upsert",
            "id": "id",
            "order": "id",
            "late": True,
            "skip_nulls": True,
        },
        {"routing": "unknown"},
    ],
)
def test_invalid_options_raise(spark, store, options):
    with pytest.raises(SettingsError):
        save(
            store,
            create_df(spark, ROW_SCHEMA, (1, "a")),
            "i/t",
            WriteOptions(**options),
        )


def test_reserved_column_name_raises(spark, store):
    with pytest.raises(SettingsError, match="_folder"):
        save(store, create_df(spark, "_folder string", ("inbox",)), "i/t")


def test_missing_script_parameter_raises():
    with pytest.raises(SettingsError, match="step"):
        Script({"n": add("step")}, {"other": "n"})


@pytest.mark.parametrize(
    "ddl_type, value",
    [
        ("timestamp", datetime(2024, 12, 30, 0, 15, tzinfo=UTC)),
        ("timestamp_ntz", datetime(2024, 12, 30, 0, 15)),
        ("date", date(2024, 12, 30)),
        ("string", "2024-12-29T22:15:00-02:00"),
        ("bigint", 1_735_517_700_000),
    ],
)
def test_date_routing_uses_utc_and_calendar_year(spark, ddl_type, value):
    df = create_df(spark, f"at {ddl_type}", (value,))
    writes_df = WriteOptions().address(df, "year-{at:YYYY}/{at:MM/dd'Y'HH}")
    assert tuples(writes_df, "_index", "_type") == [("year-2024", "12/30Y00")]


@pytest.mark.parametrize("operation", ["index", "create", "update"])
def test_abort_fails_before_anything_is_written(spark, store, operation):
    df = create_df(
        spark, ROW_SCHEMA, (1, "a"), (None if operation == "index" else 1, "b")
    )
    with pytest.raises(RejectedRowError, match="missing_id|conflict|missing_document"):
        save(store, df, "i/t", WriteOptions(operation, id="id"))
    assert not Path(str(store.root)).exists()


@pytest.mark.parametrize("policy, warnings", [("warn", 1), ("ignore", 0)])
def test_rejected_rows_are_stored_with_all_columns_and_reason(
    spark, store, caplog, policy, warnings
):
    df = create_df(
        spark, ROW_SCHEMA, (1, "a"), (None, "a"), (None, "a"), (2, ""), (3, None)
    )
    options = WriteOptions(id="id", exclude=["kind"], on_reject=policy)
    with caplog.at_level(logging.WARNING, "docsheaf"):
        result = save(store, df, "i/{kind}", options)
    assert len(caplog.records) == warnings
    assert "kind" not in result.read().columns and store.resources() == [
        Resource("i", "a")
    ]
    assert tuples(store.rejected(), "_id") == [(None,), (None,), ("2",), ("3",)]
    assert tuples(restore_original_rows(store.rejected(), ROW_SCHEMA)) == [
        (None, "a", "missing_id"),
        (None, "a", "missing_id"),
        (2, "", "unroutable:kind"),
        (3, None, "unroutable:kind"),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"id": "id"}, {"id": "id", "operation": "upsert"}]
)
def test_incompatible_field_type_change_raises(spark, store, options):
    save(store, create_df(spark, ROW_SCHEMA, (1, "007")), "i/t", WriteOptions(id="id"))
    with pytest.raises(TypeConflictError, match="'kind' cannot be both string and int"):
        save(
            store,
            create_df(spark, "id bigint, kind int", (2, 7)),
            "i/t",
            WriteOptions(**options),
        )
    assert tuples(store.read(), "id", "kind") == [(1, "007")]


def test_empty_input_writes_nothing(spark, store):
    result = save(store, create_df(spark, ROW_SCHEMA), "i/t")
    assert (
        store.resources() == []
        and result.read().count() == 0
        and store.rejected().count() == 0
    )
    assert not list(Path(str(store.root)).rglob("*.parquet"))


def test_routed_write_leaves_other_resources_untouched(spark, store):
    save(
        store,
        create_df(spark, ROW_SCHEMA, (1, "a"), (1, "b")),
        "i/{kind}",
        WriteOptions(id="id"),
    )
    original_parts = store.parts("i/a")
    save(
        store,
        create_df(spark, ROW_SCHEMA, (1, "b"), (1, "c")),
        "i/{kind}",
        WriteOptions(id="id"),
    )
    assert store.parts("i/a") == original_parts
    assert tuples(store.read("i"), "_type", "_version") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
    ]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_save_can_read_from_its_own_target(spark, store, mode):
    save(
        store,
        create_df(spark, ROW_SCHEMA, (1, "a"), (2, "b")),
        "{kind}/t",
        WriteOptions(id="id"),
    )
    save(store, store.read("_all"), "a/{_type}", WriteOptions(id="_id"), mode=mode)
    assert tuples(store.read(), "_index", "_id") == [("a", "1"), ("a", "2"), ("b", "2")]


def test_missing_target_is_not_created_when_auto_create_is_disabled(spark, store):
    df = create_df(spark, ROW_SCHEMA, (1, "a"), (2, "typo"))
    options = WriteOptions(auto_create=False, on_reject="ignore")
    with pytest.raises(MissingResourceError, match="i/a"):
        save(store, df, "i/a", options)
    store.create("i/a", ROW_SCHEMA)
    save(store, df, "i/{kind}", options)
    assert store.resources() == [Resource("i", "a")] and tuples(store.read(), "id") == [
        (1,)
    ]
    assert not list(Path(str(store.root)).rglob("*typo*"))


def test_extracts_metadata_from_binary_json_column(spark, store):
    payload = '{"key": {"id": 7}, "n": 3, "owner": "é", "at": "2024-01-02"}'
    df = create_df(
        spark,
        "line binary",
        (payload.encode(),),
        (payload.replace("2024", "24").encode(),),
    )
    options = WriteOptions(
        json="line",
        id="key.id",
        parent="owner",
        version="n",
        timestamp="at",
        on_reject="ignore",
    )
    result = save(store, df, "i/{n}", options)
    assert tuples(
        result.read(), "_type", "_id", "_parent", "_version", "_timestamp", "_source"
    ) == [("3", "7", "é", 3, datetime(2024, 1, 2, tzinfo=UTC), payload)]
    assert tuples(result.rejected(), "_reason") == [("bad_timestamp",)]


def test_scalar_side_metadata_is_used_as_id(spark, store):
    df = create_df(
        spark, "side int, name string", (3, "a"), (3, "b"), (None, "c"), (None, "d")
    )
    stored_df = save(store, df, "i/t", WriteOptions(side_metadata="side")).read()
    ids = dict(tuples(stored_df, "name", "_id"))
    assert "side" not in stored_df.columns
    assert (
        sorted(ids) == ["b", "c", "d"]
        and ids["b"] == "3"
        and len(set(ids.values())) == 3
    )


def test_side_metadata_accepts_map_column(spark):
    df = create_df(
        spark, "id int, side map<string,string>", (1, {"ttl": "2d", "version": "23"})
    )
    writes_df = WriteOptions(id="id", ttl="<1d>", side_metadata="side").address(
        df, "i/t"
    )
    assert tuples(writes_df, "_id", "_ttl", "_version", "_version_type") == [
        ("1", "2d", 23, "external")
    ]


def test_metadata_is_extracted_before_fields_are_converted_renamed_and_excluded(
    spark, store
):
    options = WriteOptions(
        id="id",
        converters=Converters(by_path={"kind": F.upper}),
        names=FieldNames({"kind": "about.@kind", "id": "about.id"}),
        exclude=["*.id"],
    )
    stored_df = save(
        store, create_df(spark, ROW_SCHEMA, (1, "a")), "i/{kind}", options
    ).read()
    assert tuples(stored_df, "_type", "_id", "about") == [("a", "1", {"@kind": "A"})]


@pytest.mark.parametrize(
    "options, n_rejected, n_conflicts",
    [
        ({}, 1, 0),
        ({"id": "id"}, 2, 0),
        ({"id": "id", "order": "seq", "redelivered": True}, 2, 0),
        ({"id": "id", "operation": "create"}, 3, 1),
        ({"id": "id", "operation": "update", "order": "seq"}, 3, 0),
    ],
)
def test_save_reports_write_metrics(spark, store, options, n_rejected, n_conflicts):
    payloads = ['{"id":1}', '{"id":2}', '{"é":3}', "not JSON"]
    df = create_df(spark, "seq bigint, text string", *enumerate(payloads))
    save(store, df.filter("seq = 0"), "i/t", WriteOptions(json="text", id="id"))
    options = WriteOptions(json="text", on_reject="ignore", **options)
    counts = (4, 4 - n_rejected, n_rejected)
    expected = (*counts, n_conflicts, *(8 * count for count in counts))
    assert save(store, df, "i/t", options, figures=True).figures == expected


@pytest.mark.parametrize("target", ["i/t", "i/{kind}", "i/new"])
@pytest.mark.parametrize("order", [None, "id"])
def test_write_metrics_are_zero_for_empty_input(spark, store, target, order):
    options = WriteOptions(id="id", order=order)
    stored_df = save(
        store, create_df(spark, ROW_SCHEMA, (1, "t")), "i/t", options
    ).read()
    for empty_df in (create_df(spark, ROW_SCHEMA), stored_df.filter("id > 1")):
        assert set(save(store, empty_df, target, options, figures=True).figures) == {0}


def test_write_metrics_do_not_rescan_input(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 10, 1, 1).mapInArrow(count_rows, "id long")
    result = save(store, df, "i/t", WriteOptions(on_reject="ignore"), figures=True)
    assert result.figures.bytes_sent == 10 * len('{"id":0}') and rows_read.value == 10
