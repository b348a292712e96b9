"""Tests for the store: resource selection, maintenance, shards and snapshots."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from docsheaf import Resource, Store, WriteOptions, save
from docsheaf.errors import (
    ConcurrentWriteError,
    MissingResourceError,
    SettingsError,
    SnapshotError,
)
from docsheaf.sources.locations import Location
from docsheaf.sources.snapshots import Repository
from tests.helpers import create_df, tuples

DOCUMENT_SCHEMA = "_index string, _type string, n int"


@pytest.fixture
def filled(spark, store):
    rows = [
        ("a-1", "x", 1),
        ("a-1", "y", 2),
        ("a-2", "x", 3),
        ("b", "02", 4),
        ("b", "2", 5),
    ]
    store.append(create_df(spark, DOCUMENT_SCHEMA, *rows))
    return store


def collect_n_values(df):
    return [n for (n,) in tuples(df, "n")]


def test_read_scans_only_selected_resources(filled):
    filled.set_alias("some", ["a-2", "b", "b", "gone"])
    expected_by_selection = {
        "_all": [1, 2, 3, 4, 5],
        "a-*,a-1/x": [1, 3],
        "_all/y,2": [2, 5],
        "a-1/": [1, 2],
        "some,b": [3, 4, 5],
        Resource("b", "02"): [4],
    }
    for selection, expected in expected_by_selection.items():
        df = filled.read(selection)
        assert collect_n_values(df) == expected and len(df.inputFiles()) == len(
            expected
        )


def test_missing_resource_raises_with_its_name_unless_treated_as_empty(filled):
    for selection, name in {"a-1/z": "a-1/z", "A-1": "A-1", "a-1,c/x": "c"}.items():
        with pytest.raises(MissingResourceError, match=f"^{name} "):
            filled.read(selection)
    assert filled.read("c/x", missing_as_empty=True).count() == 0
    assert filled.is_empty("c/x") and not filled.is_empty("b")
    assert filled.is_empty("b", F.col("n") > 5) and not filled.is_empty(
        "b", F.col("n") > 4
    )


def test_arbitrary_resource_names_round_trip(spark, store):
    names = [
        "",
        " ",
        ".",
        "..",
        "~",
        "a@b",
        "a/b",
        "%2F",
        "+",
        "*",
        "{x}",
        "É",
        "é" * 300,
        "\x00",
    ]
    store.append(
        create_df(
            spark, DOCUMENT_SCHEMA, *((name, name, n) for n, name in enumerate(names))
        )
    )
    reopened_store = Store(spark, store.root)
    for n, name in enumerate(names):
        assert collect_n_values(reopened_store.read(Resource(name, name))) == [n]


def test_schemas_merge_by_name_across_writes(spark, store):
    save(store, create_df(spark, "n int, box struct<a:int>", (1, {"a": 1})), "i/t")
    save(
        store,
        create_df(spark, "box struct<b:string>, n bigint", ({"b": "x"}, 2), (None, 3)),
        "i/t",
    )
    assert tuples(store.read(), "n", "box") == [
        (1, {"a": 1, "b": None}),
        (2, {"a": None, "b": "x"}),
        (3, None),
    ]


def test_truncate_keeps_resource_and_drop_removes_it(filled):
    before_df = filled.read()
    filled.truncate([Resource("b", "2"), Resource("never", "was")])
    filled.drop("a-1")
    assert list(map(str, filled.resources())) == ["a-2/x", "b/02", "b/2"]
    assert collect_n_values(filled.read("b/2")) == [] and collect_n_values(
        filled.read()
    ) == [3, 4]
    assert collect_n_values(before_df) == [1, 2, 3, 4, 5]
    unused_dirs = [
        Path(path).parent.name for path in filled.unused_folders() if "/data/" in path
    ]
    assert unused_dirs == ["resource=a-1@x", "resource=a-1@y", "resource=b@2"]


def test_latest_resource_directory_is_readable_as_plain_parquet(spark, filled):
    filled.truncate("b/2")
    for name, expected in {"b@2": [], "b@02": [4]}.items():
        latest_dir = max(Path(str(filled.root), "data", f"resource={name}").iterdir())
        assert collect_n_values(spark.read.parquet(f"{latest_dir}/*")) == expected


def test_next_reader_completes_interrupted_commit(spark, filled, monkeypatch):
    original_move = Location.move_once

    def fail_move_for_one_resource(source, target):
        if "resource=b@2/" in str(target):
            raise InterruptedError
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_once", fail_move_for_one_resource)
        filled.replace("_all", filled.read().withColumn("n", F.col("n") * 10))
    assert collect_n_values(Store(spark, filled.root).read()) == [10, 20, 30, 40, 50]


def test_commit_marker_size_does_not_grow_with_write_history(spark, store):
    for _ in range(4):
        save(store, spark.range(1), "i/t")
    markers = list(Path(str(store.root), "committed").glob("*.json"))
    assert len(markers) == 4 and len({marker.stat().st_size for marker in markers}) == 1
    assert len(store.parts()) == 1 and store.read().count() == 4


def test_reads_before_and_after_append_are_isolated_within_one_query(spark, filled):
    before_df = filled.read("b/2").groupBy().count()
    filled.append(create_df(spark, DOCUMENT_SCHEMA, ("b", "2", 6)))
    assert tuples(before_df.union(filled.read("b/2").groupBy().count())) == [(1,), (2,)]


def test_failed_write_leaves_data_unchanged(filled):
    failing_df = filled.read().withColumn(
        "n", F.expr("if(n < 5, 0, raise_error('no'))")
    )
    with pytest.raises(PySparkException):
        filled.replace("_all", failing_df)
    assert collect_n_values(filled.read()) == [1, 2, 3, 4, 5]


def test_write_based_on_stale_read_raises_concurrent_write_error(spark, filled):
    base_parts = filled.parts("b")
    staged = filled.stage(filled.read_parts(base_parts))
    Store(spark, filled.root).truncate("b")
    with pytest.raises(ConcurrentWriteError):
        filled.publish(staged, base_parts)
    assert filled.is_empty("b")


def test_shards_are_independently_readable_and_colocate_parents_and_children(
    spark, store
):
    store.set_shards("family", 3)
    save(store, spark.range(30), "family/parent", WriteOptions(id="id"))
    save(store, spark.range(90), "family/child", WriteOptions(parent=F.col("id") % 30))
    parent_counts = []
    for shard in range(3):
        parent_ids = tuples(store.read("family/parent", shard=shard), "_id")
        referenced_parent_ids = tuples(
            store.read("family/child", shard=shard), "_parent"
        )
        assert sorted(parent_ids * 3) == referenced_parent_ids
        parent_counts.append(len(parent_ids))
    assert sum(parent_counts) == 30 and min(parent_counts) > 0
    with pytest.raises(SettingsError):
        store.set_shards("family", 4)


def test_snapshot_restore_is_self_contained_and_idempotent(spark, filled, tmp_path):
    filled.truncate("a-1/y")
    repository = Repository(spark, tmp_path / "snapshots")
    snapshot = repository.take(filled, "first", exclude=["a-2"])
    assert repository.snapshots() == [snapshot] == [("first", ["a-1", "b"], True)]
    target_store = Store(spark, tmp_path / "other")
    target_store.append(
        create_df(spark, DOCUMENT_SCHEMA, ("a-1", "newer", 6), ("b", "2", 7))
    )
    for _ in range(2):
        assert repository.restore("first", target_store, include=["a*"]) == ["a-1"]
        assert list(map(str, target_store.resources())) == ["a-1/x", "a-1/y", "b/2"]
        assert collect_n_values(target_store.read()) == [1, 7]
    assert all("/other/" in file for file in target_store.read().inputFiles())
    with pytest.raises(SnapshotError, match="already exists"):
        repository.take(filled, "first")


def test_missing_and_incomplete_snapshots_are_not_restored(spark, filled, tmp_path):
    repository = Repository(spark, tmp_path / "snapshots")
    with pytest.raises(SnapshotError, match="no snapshot"):
        repository.restore("never", filled)
    # Corrupt a data file so the snapshot copy fails partway through.
    next(Path(str(filled.root)).rglob("part-*.parquet")).write_text("not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        repository.take(filled, "broken")
    with pytest.raises(SnapshotError, match="incomplete"):
        repository.restore("broken", filled)
