"""Tests for schema discovery, mapping inference, field audits and estimates."""

import json
import logging
import random

import pytest
from pyspark.sql import functions as F
from docsheaf.errors import MissingFieldError
from docsheaf.operators import estimates, mappings
from docsheaf.operators.audit import audit_fields
from tests.helpers import create_df, create_json_documents, tuples, values
from tests.job_models import nearest_paths


def test_detects_type_mismatches_against_existing_mapping(spark):
    texts = [
        '{"a":"x","b":[1,"one"]}',
        '{"a":{"c":1},"kept":"x"}',
        '{"b":"2","kept":true}',
        "[]",
    ]
    fields_df = mappings.with_fields(create_json_documents(spark, *texts))
    existing_df = create_df(
        spark, "path string, type string", ("kept", "boolean"), ("unseen", "date")
    )
    mapping_df = mappings.infer_first_value_mapping(fields_df, "n", existing_df)
    expected = {
        "a": "string",
        "a.c": "long",
        "b": "long",
        "kept": "boolean",
        "unseen": "date",
    }
    assert dict(tuples(mapping_df, "path", "type")) == expected
    checked_df = mappings.with_type_mismatches(fields_df, mapping_df, "n")
    assert values(checked_df, "misfits") == [["b"], ["a", "kept"], [], None]


def test_suggestions_match_brute_force_search(spark):
    rng = random.Random(5)

    def random_string(length):
        return "".join(rng.choices("ab😀", k=length))

    def add_typos(path):
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(path) + 1)
            path = (
                path[:pos]
                + random_string(rng.randrange(2))
                + path[pos + rng.randrange(2) :]
            )
        return path

    names = [random_string(rng.choice([1, 4, 15, 17, 30])) for _ in range(25)]
    known_paths = {"box", *(f"box.{name}" for name in names)}
    missing_paths = {
        add_typos(rng.choice([*sorted(known_paths), *names])) for _ in range(200)
    } - known_paths
    documents_df = create_json_documents(
        spark, json.dumps({"box": dict.fromkeys(names)})
    )
    requests_df = create_df(
        spark,
        "_index string, field_path string",
        *(("i", path) for path in missing_paths),
    )
    suggestions = dict(
        tuples(audit_fields(documents_df, requests_df), "field_path", "suggestions")
    )
    assert suggestions == {
        path: nearest_paths(path, known_paths) for path in missing_paths
    }


def test_audit_policies(spark, caplog):
    documents_df = create_json_documents(spark, '{"links":{"url":null}}')
    requests_df = create_df(
        spark, "_index string, field_path string", ("i", "ulr"), ("i", "_id")
    )
    with caplog.at_level(logging.WARNING, "docsheaf"):
        assert (
            tuples(audit_fields(documents_df, requests_df, "ignore"), "status")
            == [("unchecked",)] * 2
        )
        assert not caplog.records
        audit_fields(documents_df, requests_df)
    assert caplog.messages == ["no document has 'ulr' in i (perhaps links.url)"]
    with pytest.raises(MissingFieldError, match="ulr"):
        audit_fields(documents_df, requests_df, "strict")
    many_requests_df = spark.range(25).selectExpr(
        "'i' AS _index", "string(id) AS field_path"
    )
    with pytest.raises(MissingFieldError, match="and 5 more, 25 in all"):
        audit_fields(documents_df, many_requests_df, "strict")


def test_field_share_estimates_are_accurate_for_sorted_mostly_malformed_input(spark):
    row_id = F.col("id")
    payload = F.when(row_id < 400, '{"rare":null}').when(
        row_id < 10_000, '{"a":[{"b":1},{"b":2}]}'
    )
    df = spark.range(200_000).withColumn(
        "_source", payload.when(row_id < 40_000, "{}").otherwise("junk")
    )
    shares = dict(tuples(estimates.estimate_field_shares(df, "id")))
    assert shares == pytest.approx({"rare": 0.01, "a": 0.24, "a.b": 0.24}, abs=0.02)
    assert shares["a"] != 0.24


def test_point_format_estimates_are_accurate_for_large_small_and_sparse_indices(spark):
    row_id = F.col("id")
    index = (
        F.when(row_id < 3, "small").when(row_id < 30_000, "large").otherwise("sparse")
    )
    payload = (
        F.when(row_id < 10_000, '{"at":[1,2]}')
        .when(row_id <= 30_000, '{"at":"1,2"}')
        .otherwise("{}")
    )
    venues_df = spark.range(60_000).withColumns({"_index": index, "_source": payload})
    rows = tuples(estimates.estimate_point_formats(venues_df, "at", "id"))
    shares = {
        (index, point_format): share for index, point_format, share in rows if share
    }
    expected = {("large", "array"): 1 / 3, ("large", "text"): 2 / 3}
    expected |= {("small", "array"): 1, ("sparse", "text"): 1}
    assert len(rows) == 12 and shares == pytest.approx(expected, abs=0.05)
