"""Tests for store reads: persisted mappings, mixed formats, filter modes and lossless JSON."""

from datetime import date

import pytest

from docsheaf import WriteOptions, save
from docsheaf.errors import SettingsError
from docsheaf.functions.json_values import parse_objects
from docsheaf.operators.hits import as_json
from docsheaf.operators.json_reads import drop_unmapped, extract_paths
from docsheaf.sources.snapshots import Repository
from tests.helpers import create_df, create_json_documents, tuples, values

MAPPING_SCHEMA = "day date, box struct<n:int>"
JSON_WRITE_OPTIONS = WriteOptions(json="text", on_reject="ignore")


def texts(spark, *documents):
    return create_df(spark, "text string", *((text,) for text in documents))


def test_mapping_persists_until_resource_is_dropped(spark, store, tmp_path):
    store.create_mapped("i/t", MAPPING_SCHEMA)
    original_mappings = store.mappings()
    repository = Repository(spark, tmp_path / "snapshots")
    save(store, texts(spark, "{}"), "i/t", JSON_WRITE_OPTIONS, mode="overwrite")
    repository.take(store, "filled")
    store.truncate("i/t")
    store.create_mapped("i/t", MAPPING_SCHEMA)
    with pytest.raises(SettingsError, match="already exists"):
        store.create_mapped("i/t", "day string")
    store.drop("i/t")
    save(store, texts(spark, '{"day":"never"}'), "i/t", JSON_WRITE_OPTIONS)
    assert store.mappings() == {} and store.read().count() == 1
    repository.restore("filled", store)
    assert store.mappings() == original_mappings and tuples(
        store.read(), "_source"
    ) == [("{}",)]


@pytest.mark.parametrize(
    "number", ["1234567890" * 4, "1e400", "-0.12345678901234567890123E+5"]
)
def test_reserialized_json_preserves_arbitrary_precision_numbers(spark, number):
    df = create_json_documents(spark, f'{{"box":{{"n": {number}}},"_metadata":0}}')
    expected_json = f'{{"n":{number}}}'
    assert values(drop_unmapped(df, "box struct<n:long>"), "_source") == [
        f'{{"box":{expected_json}}}'
    ]
    assert values(extract_paths(df, ["box"]), "json_value") == [expected_json]
    assert (
        as_json(df, "_metadata")
        .first()["_source"]
        .endswith(f'}},"box":{expected_json}}}')
    )


def test_trailing_text_cannot_spoof_end_of_document_sentinel(spark):
    # Synthetic input crafted for this test.
    spoofed_json = '{"id":"a"},{"docsheaf: end of document":0}] junk'
    parsed_df, document = parse_objects(create_json_documents(spark, spoofed_json))
    assert parsed_df.filter(document.is_object).count() == 0
