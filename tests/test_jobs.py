"""Test each built-in job against its reference SQL, row-by-row model or documented bounds."""

import json
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import cache
from importlib.resources import files
from itertools import product

import pyarrow.parquet as pq
import pytest

from docsheaf.functions.languages import LANGUAGES
from docsheaf.jobs.registry import all_jobs
from docsheaf.jobs.searches import LANGUAGE_SEARCHES
from tests import plain_rules
from tests.helpers import assert_same_rows, query_duckdb, records, read_table_rows
from tests.job_models import documents, events, document_key

JOBS = all_jobs()
SQL_FILES = {file.stem: file for file in (files("docsheaf.jobs") / "sql").iterdir()}
PROPERTY_TESTED_JOBS = {
    "cogroup_paged",
    "estimate_field_shares",
    "geo_format_estimate",
    "read_discovered_schema",
    "search_language_analyzer",
}


@pytest.fixture(scope="module")
def result(request, spark, data_dir):
    """Yield a cached lookup of rows by job name, prefetching the selected tests' jobs concurrently."""
    with ThreadPoolExecutor(6) as pool:
        submit_job = cache(
            lambda name: pool.submit(lambda: records(JOBS[name](spark, data_dir)))
        )
        for item in request.session.items:
            if item.name.startswith("test_job_matches"):
                submit_job(item.callspec.params["name"])
        yield lambda name: submit_job(name).result()


@pytest.fixture(scope="module")
def table(data_dir):
    return cache(lambda name: read_table_rows(data_dir, name))


def test_every_job_is_documented(pytestconfig):
    guide = (pytestconfig.rootpath / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in guide] == []


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_reference_sql(name, result, data_dir):
    assert_same_rows(
        result(name), query_duckdb(data_dir, SQL_FILES[name].read_text("utf-8"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_delimited_artists",
        "load_logs_by_day",
        "stream_upsert",
        "run_configured_job",
    ],
)
def test_load_is_idempotent(name, spark, sample_dir, store):
    states = []
    for _ in range(2):
        JOBS[name](spark, str(sample_dir), store.root)
        stored_df = store.read()
        states.append(
            records(stored_df.select(*sorted(stored_df.columns)))
            + records(store.rejected())
        )
    assert_same_rows(*states)


def test_generated_ids_are_distinct(result):
    ids = [row["doc_id"] for row in result("save_generated_ids")]
    assert all(ids) and len(set(ids)) == len(ids)


def test_shards_are_assigned_by_routing_key_and_balanced(result):
    assignments = {
        (row["routing"], row["shard"]) for row in result("save_parent_child")
    }
    sizes = Counter(shard for _, shard in assignments)
    assert len(assignments) == len(dict(assignments))
    assert (
        sorted(sizes) == [0, 1, 2, 3, 4] and min(sizes.values()) > len(assignments) / 10
    )


def test_flushes_respect_size_limit(result):
    sizes = Counter(row["flush_id"] for row in result("stream_append_batches"))
    assert None not in sizes and max(sizes.values()) <= 1_000


def test_exported_json_has_no_line_breaks(result):
    assert all(
        len(row["doc"].splitlines()) == 1 for row in result("export_json_with_metadata")
    )


@pytest.mark.parametrize("name", ["bulk_export_index", "bulk_export_upsert"])
def test_bulk_files_respect_size_limits(name, result):
    sizes_by_file = defaultdict(list)
    for row in result(name):
        sizes_by_file[row["file_name"]].append(
            len(f"{row['action']}\n{row['body']}\n".encode())
        )
    assert all(
        len(sizes) <= 1_000 and sum(sizes) <= 2**20 for sizes in sizes_by_file.values()
    )


def test_bulk_upserts_replay_in_order(result):
    entries = result("bulk_export_upsert")
    seq_by_position = {
        (entry["file_name"], entry["position"]): entry["seq"] for entry in entries
    }
    assert len(seq_by_position) == len(entries)
    assert [seq_by_position[key] for key in sorted(seq_by_position)] == sorted(
        seq_by_position.values()
    )
    assert all(
        position == 0 or (file, position - 1) in seq_by_position
        for file, position in seq_by_position
    )


def test_estimated_field_shares_are_within_tolerance(result, table):
    bodies = [event for _, event in events(table)]
    counts = Counter(
        path for body in bodies for path in {p for p, *_ in plain_rules.walk_json(body)}
    )
    shares = {row["path"]: row["share"] for row in result("estimate_field_shares")}
    common_paths = {path for path in counts if counts[path] >= len(bodies) / 100}
    assert common_paths <= set(shares) <= set(counts)
    assert all(
        abs(shares[path] - counts[path] / len(bodies)) <= 0.02 for path in shares
    )


def test_estimated_geo_format_shares_are_within_tolerance(result, table):
    format_counts = defaultdict(Counter)
    for row, body in documents(table):
        point = body.get("location")
        if row["type_name"] == "venue" and isinstance(point, (dict, list)):
            format_counts[row["index_name"]][plain_rules.json_kind(point)] += 1
        elif row["type_name"] == "venue" and isinstance(point, str):
            format_counts[row["index_name"]]["text" if "," in point else "geohash"] += 1
    rows = result("geo_format_estimate")
    assert len(rows) == 4 * len(format_counts)
    for index, counts in format_counts.items():
        shares = {
            row["format"]: row["share"] for row in rows if row["index_name"] == index
        }
        assert sum(shares[name] for name in counts) == pytest.approx(1)
        assert all(
            abs(shares[name] - counts[name] / counts.total()) <= 0.05 for name in shares
        )


def test_paged_and_unpaged_cogroups_have_the_same_members(spark, data_dir, result):
    def flatten_members(rows):
        sides = ("parents", "children")
        return [
            (row["artist_id"], member)
            for row in rows
            for side in sides
            for member in row[side]
        ]

    pages = records(JOBS["cogroup_paged"](spark, data_dir, page_size=2))
    assert len(pages) > len(result("cogroup_collections"))
    assert_same_rows(
        flatten_members(pages), flatten_members(result("cogroup_collections"))
    )


def test_inferred_schema_casts_every_value_or_preserves_raw_json(result, table):
    def assert_preserved(expected, actual, path, type_mismatches):
        while (
            isinstance(expected, dict) and isinstance(actual, list) and path != "extra"
        ):
            (actual,) = actual
        if path in type_mismatches:
            assert json.loads(type_mismatches[path], parse_float=Decimal) == expected
        elif expected is None or (isinstance(expected, str) and not expected.strip()):
            return
        elif isinstance(expected, (dict, list)) and isinstance(actual, str):
            assert json.loads(actual) == json.loads(json.dumps(expected, default=float))
        elif isinstance(expected, dict) and path not in ("location", "area", "extra"):
            for name, member in expected.items():
                typed_value = actual[name if name in actual else f"{name}_2"]
                assert_preserved(
                    member, typed_value, f"{path}.{name}".lstrip("."), type_mismatches
                )
        else:
            assert actual is not None, path

    rows_by_key = {document_key(row): row for row in result("read_discovered_schema")}
    assert len(rows_by_key) == len(table("doc_store"))
    for source_row, body in documents(table):
        row = rows_by_key[document_key(source_row)]
        assert_preserved(
            body,
            row,
            "",
            {mismatch["path"]: mismatch["json"] for mismatch in row["misfits"]},
        )


def test_inferred_schema_handles_dirty_sample_data(spark, sample_dir):
    rows_by_key = {
        document_key(row): row
        for row in records(JOBS["read_discovered_schema"](spark, sample_dir))
    }
    for source_row, body in documents(lambda name: read_table_rows(sample_dir, name)):
        row, price = rows_by_key[document_key(source_row)], body.get("price")
        assert row["price"] == plain_rules.to_double(price)
        assert row["in_stock"] == plain_rules.to_boolean(body.get("in_stock"))
        if isinstance(price, (list, dict, bool)):
            assert "price" in [mismatch["path"] for mismatch in row["misfits"]]
        if isinstance(body.get("tags"), str) and body["tags"].strip():
            assert row["tags"] == [body["tags"]]
        if isinstance(body.get("SKU"), str):
            assert row["SKU_2"] == body["SKU"]
    formats = {
        row["location"]["format"] for row in rows_by_key.values() if row["location"]
    }
    assert formats == {"object", "array", "text", "geohash"}


def test_language_search_matches_brute_force_stemming(result, table):
    expected = []
    for row, (language, query) in product(
        table("documents"), LANGUAGE_SEARCHES.items()
    ):
        stop_words, stem = LANGUAGES[language].stop_words, LANGUAGES[language].stem
        query_stems = {
            stem(word) for word in set(plain_rules.tokens(query)) - stop_words
        }
        word_counts = Counter(plain_rules.tokens(row["text"]))
        matched_words = sorted(
            word for word in set(word_counts) - stop_words if stem(word) in query_stems
        )
        if matched_words:
            n_matches = sum(word_counts[word] for word in matched_words)
            expected.append(
                (row["doc_id"], row["lang"], language, query, matched_words, n_matches)
            )
    assert any(len(matched_words) > 1 for *_, matched_words, _ in expected)
    assert_same_rows(
        [list(row.values()) for row in result("search_language_analyzer")], expected
    )


def test_every_job_handles_empty_tables(spark, sample_dir, tmp_path):
    for path in sample_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), tmp_path / path.name)

    def count_output_rows(name):
        return len(JOBS[name](spark, str(tmp_path)).collect())

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(count_output_rows, name) for name in JOBS}
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {name: outcome for name, outcome in outcomes.items() if outcome} == {
        "count_field_presence": 8,
        "filter_modes": 24,
        "read_missing_resources": 6,
        "save_modes": 12,
        "save_with_figures": 2,
    }
