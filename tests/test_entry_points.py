"""Tests for SQL tables, settings-driven jobs, the CLI and the working directory."""

import json
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from docsheaf import SqlTables, WriteOptions, cli, runtime, save
from docsheaf.errors import SettingsError
from docsheaf.plans.configured import ConfiguredJob
from tests.helpers import create_df, tuples

TRIP_SCHEMA = "id int, notes string, party int"


@pytest.fixture
def trips(spark, store):
    rows = [
        (1, "Harbor tour", 2),
        (2, "harbor", 1),
        (3, "airport", 9),
        (None, "old harbor", 4),
    ]
    save(store, create_df(spark, TRIP_SCHEMA, *rows), "travel/trips")
    return store


@pytest.fixture
def run_command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: (cli.main(list(map(str, args))), capsys.readouterr())


def test_sql_inserts_respect_write_options_and_can_read_target_table(spark, store):
    store.create("i/t", "id int, name string")
    with SqlTables(spark) as tables:
        tables.attach("items", store, "i/t", write=WriteOptions(id="id"))
        tables.sql("INSERT INTO items VALUES (1, 'a'), (2, 'b')")
        tables.sql("insert into Items (name, id) values ('c', 2)")
        assert tuples(tables.sql("SELECT * FROM items")) == [(1, "a"), (2, "c")]
        tables.sql(
            "INSERT OVERWRITE TABLE items SELECT id + 1, name FROM items WHERE id = 2"
        )
        assert tuples(store.read(), "_id", "name") == [("3", "c")]
        tables.sql("INSERT OVERWRITE items SELECT * FROM items WHERE false")
        assert tables.sql("SELECT * FROM items").count() == 0
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO `my items` VALUES (1, 'a')",
        "/* 😀 INSERT INTO other */ -- note\n INSERT OVERWRITE TABLE `My Items` SELECT 1L, 'a'",
        "WITH new AS (SELECT 'a' name, 1 id) INSERT INTO `my items` BY NAME SELECT * FROM new",
    ],
)
def test_sql_inserts_support_quoted_identifiers_comments_and_ctes(
    spark, store, statement
):
    store.create("i/t", "id int, name string")
    with SqlTables(spark) as tables:
        tables.attach("my items", store, "i/t")
        tables.sql(statement)
    assert tuples(store.read(), "id", "name") == [(1, "a")]


@pytest.mark.parametrize("verb", ["INTO", "OVERWRITE"])
def test_exposed_table_is_read_only(spark, tmp_path, verb):
    spark.range(2).write.parquet(str(tmp_path / "source"))
    files_before = sorted(tmp_path.rglob("*"))
    with SqlTables(spark) as tables, pytest.raises(AnalysisException):
        tables.expose("source", spark.read.parquet(str(tmp_path / "source")))
        tables.sql(f"INSERT {verb} source VALUES (7)")
    assert sorted(tmp_path.rglob("*")) == files_before


def test_sql_inserts_into_json_resource_are_stored_as_json(spark, store):
    save(
        store,
        create_df(spark, "text string", ('{"a":1}',)),
        "i/t",
        WriteOptions(json="text"),
    )
    with SqlTables(spark) as tables:
        tables.attach("items", store, "i/t")
        tables.sql("INSERT INTO items SELECT a + 1 FROM items")
    assert tuples(store.read(), "_source") == [('{"a":1}',), ('{"a":2}',)]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"read": {"resource": "a/b"}},
        {"resource": "a/b/c"},
        {"resource": "a/{field}"},
        {"resource": "a/b", "reed": {}},
        {"resource": "a/b", "read": {"fields": "id"}},
        {"resource": "a/b", "read": {"query": {"field": "id", "near": 1}}},
        {"resource": "a/b", "read": {"filters": [{"all": [{"field": "id"}]}]}},
        {"resource": "a/b", "write": {"operation": "delete"}},
        {"resource": "a/b", "write": {"operation": "upsert"}},
        {"resource": "a/b", "write": {"mode": "merge"}},
        {"resource": "a/b", "read": {"filter_mode": "fuzzy"}},
        {"resource": "a/b", "read": {"sql_filters": [["id", "near", 1]]}},
    ],
)
def test_invalid_settings_are_rejected_without_spark_session(settings):
    with pytest.raises(SettingsError):
        ConfiguredJob.from_settings(settings)


def test_settings_support_nested_conditions_and_scripts(trips):
    exclusion = {
        "any": [{"field": "id", "exists": False}, {"field": "party", "gt": 1, "lt": 3}]
    }
    script = {"rules": {"party": ["add", "n"]}, "literal_params": {"n": 10}}
    settings = {
        "resource": "travel/trips",
        "read": {"query": {"all": [{"terms": ["harb*"]}, {"not": exclusion}]}},
        "write": {"operation": "update", "id": "_id", "script": script},
    }
    ConfiguredJob.from_settings(settings).run(trips)
    assert tuples(trips.read(), "id", "party") == [(None, 4), (1, 2), (2, 11), (3, 9)]


def test_cli_runs_job_from_settings_file_with_overrides(trips, run_command, tmp_path):
    read_settings = {
        "resource": "travel/trips",
        "query": {"field": "notes", "match": "harbor"},
    }
    (tmp_path / "job.json").write_text(
        json.dumps({"read": read_settings, "write": {"id": "id"}})
    )
    args = ["run", "--store", trips.root, "--settings", tmp_path / "job.json"]
    exit_code, output = run_command(*args)
    assert exit_code == 2 and "resource to write" in output.err

    args += [
        "--set",
        "write.resource=harbor/{party}",
        "--set",
        "write.on_reject=ignore",
    ]
    for _ in range(2):
        exit_code, output = run_command(*args, "--set", 'read.fields=["id","party"]')
        assert exit_code == 0
        assert json.loads(output.out) == {
            "docs_read": 3,
            "docs_accepted": 2,
            "docs_rejected": 1,
        }
        assert tuples(trips.read("harbor"), "_id", "_type") == [("1", "2"), ("2", "1")]


def test_cli_lists_and_runs_builtin_jobs(spark, run_command, sample_dir, tmp_path):
    assert "top_sorted_hits: Find the largest" in run_command("jobs")[1].out
    args = [
        "job",
        "top_sorted_hits",
        "--data",
        sample_dir,
        "--result",
        tmp_path / "top",
    ]
    assert run_command(*args, "--set", "sise=3")[0] == 2
    assert run_command(*args, "--set", "size=3")[0] == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


def test_checkpoint_dir_holds_work_folders_and_is_required_on_cluster(spark):
    assert runtime.new_work_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
