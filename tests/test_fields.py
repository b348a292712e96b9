"""Tests for pruning, renaming, reading and encoding document fields."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from docsheaf.documents import body_fields
from docsheaf.errors import MissingResourceError, SettingsError
from docsheaf.functions.encoding import Encoding
from docsheaf.functions.json_values import leaf_paths, parse_objects
from docsheaf.functions.patterns import FieldFilter
from docsheaf.operators import hits
from docsheaf.operators.fields import (
    Converters,
    FieldNames,
    blanks_to_null,
    prune_fields,
)
from docsheaf.operators.json_reads import drop_unmapped, read_typed
from tests.helpers import (
    create_df,
    create_json_documents,
    physical_plan,
    records,
    tuples,
    values,
)

NESTED_DOCUMENT = {"top": 1, "box": {"a": 2, "list": [{"a": 3, "b": 4}]}}
NESTED_SCHEMAS = {
    "struct": "top int, box struct<a:int,list:array<struct<a:int,b:int>>>",
    "map": "top int, box struct<a:int,list:array<map<string,int>>>",
}


def serialize_body(df, encoding=Encoding()):
    return df.select(encoding.to_json(body_fields(df))).first()[0]


@pytest.mark.parametrize(
    "include, exclude, expected",
    [
        ([], [], NESTED_DOCUMENT),
        (["top", "box"], [], {"top": 1}),
        (["box.*"], [], {"box": NESTED_DOCUMENT["box"]}),
        (["*.a"], [], {"box": {"a": 2, "list": [{"a": 3}]}}),
        (["box.*st.b"], [], {"box": {"list": [{"b": 4}]}}),
        ([], ["box"], {"top": 1}),
        (
            ["box.list.*", "top"],
            ["box.*.a", "TOP"],
            {"top": 1, "box": {"list": [{"b": 4}]}},
        ),
    ],
)
def test_pruning_is_consistent_across_structs_maps_and_json(
    spark, include, exclude, expected
):
    field_filter = FieldFilter(include, exclude)
    for schema in NESTED_SCHEMAS.values():
        typed_df = create_df(spark, schema, tuple(NESTED_DOCUMENT.values()))
        assert (
            json.loads(serialize_body(prune_fields(typed_df, field_filter))) == expected
        )
    pruned_df = prune_fields(
        create_json_documents(spark, json.dumps(NESTED_DOCUMENT)), field_filter
    )
    assert json.loads(pruned_df.first()["_source"]) == expected


def test_nested_blanks_become_null_unless_disabled(spark):
    df = create_df(
        spark,
        "box struct<notes:map<string,string>>",
        ({"notes": {"a": " ", "b": " x"}},),
    )
    assert tuples(blanks_to_null(df, count_as="n"), "n", "box.notes") == [
        (1, [("a", None), ("b", " x")])
    ]
    assert tuples(blanks_to_null(df, False, "n"), "n", "box.notes.a") == [(0, " ")]


def test_read_typed_supports_additional_data_types(spark):
    text = """{"at":1500,"raw":"AQI=","price":"1.25","tiny":300,"free":{"it's":[1]},"blank":" ",
        "it's":{"a":1},"days":"2024-01-02"}"""
    schema = """at timestamp, raw binary, price decimal(4,2), tiny tinyint,
        free map<string,array<float>>, blank string, `it's` struct<a:int>, days array<timestamp>"""
    assert records(
        read_typed(create_json_documents(spark, text).select("_source"), schema)
    ) == [
        {
            "at": datetime(1970, 1, 1, 0, 0, 1, 500_000, UTC),
            "raw": b"\x01\x02",
            "price": Decimal("1.25"),
            "tiny": None,
            "free": [("it's", [1.0])],
            "blank": None,
            "it's": {"a": 1},
            "days": [datetime(2024, 1, 2, tzinfo=UTC)],
        }
    ]


def test_strict_read_reports_invalid_field_and_value(spark):
    schema = "http struct<status:int>"
    valid_df = create_json_documents(
        spark, '{"http":{"status":"200"}}', '{"http":{"status":" "}}', "{}"
    )
    assert values(read_typed(valid_df, schema, strict=True), "http.status") == [
        200,
        None,
        None,
    ]
    with pytest.raises(
        PySparkException, match='field http.status has the bad value "null"'
    ):
        read_typed(
            create_json_documents(spark, '{"http":{"status":"null"}}'),
            schema,
            strict=True,
        ).count()


def test_filters_on_typed_fields_do_not_reparse_json(spark, sample_dir):
    logs_df = spark.read.parquet(str(sample_dir / "log_feed.parquet"))
    typed_df = read_typed(
        logs_df.withColumnRenamed("payload", "_source"), "level string, took double"
    )
    assert (
        physical_plan(typed_df.filter("level = 'INFO' AND took > 1")).count("parseJson")
        == 1
    )


def test_unmapped_fields_can_be_kept(spark):
    df = create_json_documents(spark, '{"a": 1, "b": [2.50]}')
    result_df = drop_unmapped(df, "a int", keep_unmapped=True)
    assert tuples(result_df, "_source", "unmapped") == [
        ('{"a": 1, "b": [2.50]}', ["b"])
    ]


def test_maps_serialize_as_objects_with_string_keys(spark):
    schema = "counts map<int,date>, days map<date,binary>, none string"
    df = create_df(
        spark, schema, ({7: date(1970, 1, 2)}, {date(1970, 1, 2): b"\x01"}, None)
    )
    assert (
        serialize_body(df)
        == '{"counts":{"7":86400000},"days":{"86400000":"AQ=="},"none":null}'
    )
    assert serialize_body(df, Encoding(dates="iso", keep_nulls=False)) == (
        '{"counts":{"7":"1970-01-02"},"days":{"1970-01-02":"AQ=="}}'
    )


def test_nested_tuples_serialize_as_arrays(spark):
    df = create_df(
        spark, "t struct<a:int,u:struct<b:string>>", ({"a": None, "u": {"b": "x"}},)
    )
    assert serialize_body(df, Encoding(tuples="positional")) == '{"t":[null,["x"]]}'
    assert (
        serialize_body(df, Encoding(tuples="named"))
        == '{"t":[{"a":null,"u":[{"b":"x"}]}]}'
    )


def test_unserializable_values_raise_error_with_field_name(spark):
    df = spark.sql(
        "SELECT named_struct('wait', INTERVAL 1 DAY) AS box, 0.000000001 AS tiny"
    )
    with pytest.raises(SettingsError, match="box.wait"):
        serialize_body(df)
    with pytest.raises(SettingsError, match="tiny"):
        serialize_body(df.drop("box"), Encoding(decimals="refuse"))
    assert serialize_body(df.drop("box")) == '{"tiny":"0.000000001"}'


def test_typed_and_json_documents_have_the_same_untyped_views(spark):
    json_df = create_json_documents(spark, '{"n":0}').drop("n")
    for df in (json_df, create_json_documents(spark, None).drop("_source")):
        assert hits.as_json(df).first()["_source"] == '{"n":0}'
        assert hits.as_variant(df).first()["doc"].toPython() == {"n": 0}
        json_with_metadata = hits.as_json(df, "about").first()["_source"]
        assert (
            json_with_metadata == '{"about":{"_index":"i","_type":"t","_id":"0"},"n":0}'
        )


def test_metadata_includes_version_only_when_requested(spark):
    df = create_json_documents(spark, "{}").withColumn("_version", F.lit(4))
    key = {"_index": "i", "_type": "t", "_id": "0"}
    assert hits.with_metadata(df).first()["_metadata"] == key
    assert hits.with_metadata(df, "about", True).first()["about"] == key | {
        "_version": "4"
    }


@pytest.mark.parametrize("limit, kept", [(2, 2), (0, 9), (-1, 9)])
@pytest.mark.parametrize("threshold", [1, 1_000])
def test_limit_per_shard_is_exact(spark, set_conf, threshold, limit, kept):
    set_conf("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    df = create_json_documents(spark, *["{}"] * 18).withColumn("_shard", F.col("n") % 2)
    assert values(hits.limit_per_shard(df, limit, ["n"]), "_shard") == [0, 1] * kept


def test_counting_missing_resource_fails_by_default(spark):
    with pytest.raises(MissingResourceError, match="i/other"):
        hits.resource_counts(
            create_json_documents(spark, "{}"), ["i/t", "i/other"], F.lit(True)
        )


def test_leaf_paths_recurse_into_objects_but_not_arrays(spark):
    expected = {
        '{"é":null,"b":{"e":{},"c":[{"d":1}],"":{"f":"{"}},"Z":1}': [
            "Z",
            "b..f",
            "b.c",
            "é",
        ],
        '{"a":' * 300 + "1" + "}" * 300: [".".join("a" * 300)],
        '{"many":[' + "{}," * 20_000 + '1],"text":"{\\"a\\":1}"}': ["many", "text"],
        "{}": [],
        "[1]": [],
        '{"cut":': [],
        None: [],
    }
    parsed_df, document = parse_objects(
        create_df(spark, "_source string", *zip(expected))
    )
    assert (
        dict(
            parsed_df.select(
                "_source", leaf_paths(document, parsed_df["_source"])
            ).collect()
        )
        == expected
    )
