"""Test keyed writes against a sequential reference model, using data skewed toward one hot key."""

import json
import random
from contextlib import nullcontext

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from docsheaf import Script, WriteOptions, save
from docsheaf.documents import KEY_COLUMNS
from docsheaf.operators import relations
from docsheaf.operators.hot_keys import HOT_ROWS_SETTING, plan_slices
from docsheaf.operators.scripts import add, assign, greatest, least, union
from tests.helpers import assert_same_rows, create_df, records, tuples
from tests.plain_rules import merge_patch

WRITE_SCHEMA = "seq bigint, id int, version bigint, name string"
NESTED_SCHEMA = "seq bigint, id int, name string, box struct<a:int,inner:struct<b:int>>"
KEYED_WRITE_OPTIONS = {"id": "id", "order": "seq", "on_reject": "ignore"}


def random_id(rng):
    return 0 if rng.random() < 0.4 else rng.choice([None, *range(1, 12)])


def shuffle_with_duplicates(rng, writes):
    """Return the writes in random order, with a fifth of them duplicated."""
    deliveries = writes + rng.sample(writes, len(writes) // 5)
    return rng.sample(deliveries, len(deliveries))


def generate_versioned_writes(rng):
    """Generate writes with noisy, slowly increasing versions so each check both passes and fails."""
    base_versions, writes = {}, []
    for seq in range(-200, 400):
        doc_id = rng.choice([random_id(rng), 99])
        base_versions[doc_id] = base_versions.get(doc_id, 3) + (rng.random() < 0.2)
        version = base_versions[doc_id] + rng.choice([-2, -1, 0, 0, 0, 1])
        writes.append(
            (seq * 7, doc_id, None if seq % 50 == 0 else version, f"write {seq}")
        )
    return writes


def apply_writes_sequentially(state, writes, check):
    rejections = set()
    for seq, doc_id, version, name in sorted(writes):
        current_version = state.get(doc_id, (None,))[0]
        if doc_id is None or version is None:
            rejections.add(
                (seq, "missing_id" if doc_id is None else "missing_version", None)
            )
        elif check == "internal" and current_version is None:
            rejections.add((seq, "missing_document", None))
        elif current_version is None or VERSION_CHECKS[check](version, current_version):
            state[doc_id] = (version + (check == "internal"), name)
        else:
            rejections.add((seq, "conflict", current_version))
    return rejections


VERSION_CHECKS = {
    "create": lambda version, current: False,
    "internal": lambda version, current: version == current,
    "external": lambda version, current: version > current,
    "external_gt": lambda version, current: version > current,
    "external_gte": lambda version, current: version >= current,
    "force": lambda version, current: True,
}


def build_version_check_options(check, **kwargs):
    check_options = (
        {"operation": "create"} if check == "create" else {"version_type": check}
    )
    return WriteOptions(
        version="version", **check_options, **KEYED_WRITE_OPTIONS, **kwargs
    )


def seed_store_at_version_3(spark, store):
    seed_df = create_df(
        spark, WRITE_SCHEMA, *((-9999, doc_id, 3, "stored") for doc_id in range(6))
    )
    save(store, seed_df, "i/t", build_version_check_options("force"))
    return dict.fromkeys(range(6), (3, "stored"))


def assert_state(store, expected_state):
    stored_rows = tuples(store.read("i/t"), "id", "_version", "name")
    assert_same_rows(
        stored_rows,
        [(doc_id, *document) for doc_id, document in expected_state.items()],
    )


@pytest.mark.parametrize(
    "check, hot_rows",
    [*((check, 10) for check in VERSION_CHECKS), ("internal", 999), ("external", 999)],
)
def test_version_checks_match_sequential_model(spark, store, set_conf, check, hot_rows):
    set_conf(HOT_ROWS_SETTING, hot_rows)
    rng = random.Random(check)
    state = seed_store_at_version_3(spark, store)
    writes = generate_versioned_writes(rng)
    batch_df = create_df(spark, WRITE_SCHEMA, *shuffle_with_duplicates(rng, writes))
    save_result = save(
        store, batch_df, "i/t", build_version_check_options(check, redelivered=True)
    )
    expected_rejections = apply_writes_sequentially(state, writes, check)
    assert_state(store, state)
    assert (
        set(tuples(save_result.rejected(), "_seq", "_reason", "_found_version"))
        == expected_rejections
    )


@pytest.mark.parametrize("check", ["create", "external", "external_gte", "force"])
def test_late_writes_converge_regardless_of_arrival_order(spark, store, check):
    rng = random.Random(check)
    state = seed_store_at_version_3(spark, store)
    writes = generate_versioned_writes(rng)
    deliveries = shuffle_with_duplicates(rng, writes)
    for batch in (deliveries[:300], deliveries[300:]):
        save(
            store,
            create_df(spark, WRITE_SCHEMA, *batch),
            "i/t",
            build_version_check_options(check, late=True),
        )
    apply_writes_sequentially(state, writes, check)
    assert_state(store, state)


def test_hot_key_writes_are_split_into_balanced_contiguous_slices(spark, set_conf):
    set_conf(HOT_ROWS_SETTING, 100)
    doc_id = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    writes_df = spark.range(9_000).select(
        F.expr("id * id AS _seq"), *map(doc_id.alias, KEY_COLUMNS)
    )
    slices_df = (
        writes_df.groupBy("_id", plan_slices(writes_df).slice.alias("slice"))
        .agg(
            F.count("*").alias("n"),
            F.min("_seq").alias("first"),
            F.max("_seq").alias("last"),
        )
        .filter("_id = 'hot' OR slice > 0")
    )
    _, sizes, min_seqs, max_seqs = zip(
        *tuples(slices_df, "slice", "n", "first", "last")
    )
    assert sum(sizes) == 3_000 and max(sizes) < 450
    assert all(
        prev_max < next_min for prev_max, next_min in zip(max_seqs, min_seqs[1:])
    )


def drop_null_fields(value):
    if not isinstance(value, dict):
        return value
    return {
        name: drop_null_fields(member)
        for name, member in value.items()
        if member is not None
    }


@pytest.mark.parametrize("skip_nulls", [False, True])
@pytest.mark.parametrize("operation", ["update", "upsert"])
def test_partial_struct_updates_match_sequential_model(
    spark, store, operation, skip_nulls
):
    rng = random.Random(7)

    def maybe_null(value):
        return value if rng.random() < 0.8 else None

    box = {"a": -1, "own": -2, "inner": {"b": -3, "own": -4}}
    document = {"name": "old", "box": box, "own": -5}
    full_schema = "id int, name string, box struct<a:int,own:int,inner:struct<b:int,own:int>>, own int"
    seed_df = create_df(
        spark, full_schema, *((doc_id, *document.values()) for doc_id in range(40))
    )
    save(store, seed_df, "i/t", WriteOptions(id="id"))
    state = {doc_id: {"id": doc_id, **document, "_version": 1} for doc_id in range(40)}
    writes = []
    for seq in range(120):
        box = maybe_null(
            {"a": maybe_null(seq), "inner": maybe_null({"b": maybe_null(seq)})}
        )
        patch = {"id": rng.randrange(50), "name": maybe_null(str(seq)), "box": box}
        writes.append((seq, *patch.values()))
        if operation == "upsert" or patch["id"] in state:
            existing = state.get(patch["id"], {"_version": 0})
            patch["_version"] = existing["_version"] + 1
            state[patch["id"]] = merge_patch(
                existing, drop_null_fields(patch) if skip_nulls else patch
            )

    options = WriteOptions(
        operation, skip_nulls=skip_nulls, redelivered=True, **KEYED_WRITE_OPTIONS
    )
    for batch in (writes[:50], writes[50:]):
        save(
            store,
            create_df(spark, NESTED_SCHEMA, *shuffle_with_duplicates(rng, batch)),
            "i/t",
            options,
        )
    merged_rows = records(store.read("i/t").select("id", *document, "_version"))
    assert {
        row["id"]: drop_null_fields(row) for row in merged_rows
    } == drop_null_fields(state)


@pytest.mark.parametrize("operation, hot_rows", [("upsert", 10), ("update", 999)])
def test_json_patches_match_sequential_model(
    spark, store, set_conf, operation, hot_rows
):
    set_conf(HOT_ROWS_SETTING, hot_rows)
    rng = random.Random(3)

    def random_object(depth):
        names = rng.sample("abcdefgh", rng.randrange(4))
        is_nested = [depth and rng.random() < 0.9 for _ in names]
        leaves = [None, rng.random(), [{"a": 1}], "text"]
        return {
            name: random_object(depth - 1) if nested else rng.choice(leaves)
            for name, nested in zip(names, is_nested)
        }

    def create_batch(documents):
        rows = [(seq, json.dumps(document)) for seq, document in enumerate(documents)]
        return create_df(
            spark, "seq bigint, text string", *shuffle_with_duplicates(rng, rows)
        )

    state = {doc_id: random_object(3) | {"id": doc_id} for doc_id in range(6)}
    save(
        store,
        create_batch(state.values()),
        "i/t",
        WriteOptions(json="text", **KEYED_WRITE_OPTIONS),
    )
    patches = [random_object(3) | {"id": random_id(rng)} for _ in range(300)]
    save(
        store,
        create_batch(patches),
        "i/t",
        WriteOptions(operation, json="text", **KEYED_WRITE_OPTIONS),
    )
    for patch in patches:
        if patch["id"] in state or (operation == "upsert" and patch["id"] is not None):
            state[patch["id"]] = merge_patch(state.get(patch["id"]), patch)
    merged_rows = tuples(store.read("i/t"), "_id", "_source")
    assert {int(doc_id): json.loads(text) for doc_id, text in merged_rows} == state


def test_scripted_upsert_applies_multiple_rules_and_inserts_new_ids(spark, store):
    schema = "seq bigint, id int, n bigint, tags array<string>"
    save(
        store,
        create_df(spark, schema, (0, 1, 10, ["z", None])),
        "i/t",
        WriteOptions(**KEYED_WRITE_OPTIONS),
    )
    rules = {"n": add("n"), "tags": union("tags"), "last": assign("n")}
    script = Script(
        rules | {"low": least("n"), "high": greatest("n")}, {"n": "n", "tags": "tags"}
    )
    writes = [(1, 1, 5, ["b", "a"]), (2, 1, -2, None), (3, 1, None, ["a"])]
    writes += [(4, 2, None, ["y", "x"]), (5, 3, 1, []), (6, 3, 2, ["c", "c"])]
    options = WriteOptions("upsert", script=script, **KEYED_WRITE_OPTIONS)
    save(store, create_df(spark, schema, *writes), "i/t", options)
    assert tuples(
        store.read("i/t"), "id", "n", "tags", "last", "low", "high", "_version"
    ) == [
        (1, 13, ["a", "b", "z"], None, -2, 5, 4),
        (2, None, ["y", "x"], None, None, None, 1),
        (3, 3, ["c"], 2, 2, 2, 2),
    ]


def test_version_check_supports_special_column_names_and_timestamp_order(spark, store):
    df = spark.sql(
        "SELECT map('id', '7') AS `a``b`, 1 AS `c.d`, timestamp'2024-01-01' AS at"
    )
    save(store, df, "i/t", WriteOptions(id="a`b.id"))
    versioned_options = WriteOptions(
        id="a`b.id", order="at", version="c.d", version_type="internal"
    )
    stored_df = save(store, df, "i/t", versioned_options).read()
    assert tuples(stored_df, "_id", "_version", "`c.d`") == [("7", 2, 1)]


def test_counter_overflow_fails_and_leaves_state_unchanged(spark, store, set_conf):
    set_conf("spark.sql.ansi.enabled", False)
    df = create_df(spark, "seq bigint, id int, n bigint", (0, 1, 2**63 - 1))
    save(store, df, "i/t", WriteOptions(**KEYED_WRITE_OPTIONS))
    script = Script({"n": add("step")}, literal_params={"step": 1})
    with pytest.raises(PySparkException, match="overflows"):
        save(
            store,
            df,
            "i/t",
            WriteOptions("update", script=script, **KEYED_WRITE_OPTIONS),
        )
    assert tuples(store.read("i/t"), "n", "_version") == [(2**63 - 1, 1)]


@pytest.mark.parametrize("operation, kept", [("index", "last"), ("create", "first")])
def test_writes_apply_in_input_order_without_order_column(
    spark, store, operation, kept
):
    df = create_df(
        spark, "id int, name string", (1, "first"), (1, "middle"), (1, "last")
    )
    save_result = save(
        store, df, "i/t", WriteOptions(operation, id="id", on_reject="ignore")
    )
    assert tuples(save_result.read(), "name") == [(kept,)]


def test_ordered_writes_take_precedence_over_earlier_unordered_load(spark, store):
    save(
        store,
        spark.range(0, 4, 1, 4).withColumn("n", F.lit(0)),
        "i/t",
        WriteOptions(id="id"),
    )
    upsert_df = create_df(spark, "seq bigint, id bigint, n int", (1, 3, 7))
    stored_df = save(
        store,
        upsert_df,
        "i/t",
        WriteOptions("upsert", late=True, **KEYED_WRITE_OPTIONS),
    ).read()
    assert tuples(stored_df.filter("id > 1"), "id", "n", "_seq") == [
        (2, 0, None),
        (3, 7, 1),
    ]


def test_partial_update_supports_optimistic_locking(spark, store):
    seed_store_at_version_3(spark, store)
    writes = [(1, 0, 3, "a"), (2, 0, 3, "stale"), (3, 0, 4, "b"), (4, 77, 1, "unknown")]
    batch_df = create_df(spark, WRITE_SCHEMA, *writes).withColumnRenamed("name", "note")
    save_result = save(
        store,
        batch_df,
        "i/t",
        build_version_check_options("internal", operation="update"),
    )
    assert tuples(save_result.read().filter("id = 0"), "name", "note", "_version") == [
        ("stored", "b", 5)
    ]
    assert tuples(save_result.rejected(), "_seq", "_reason") == [
        (2, "conflict"),
        (4, "missing_document"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_merge_result_is_independent_of_broadcast_threshold(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relations, "MAX_BROADCAST_BYTES", broadcast_bytes)
    state = seed_store_at_version_3(spark, store)
    for writes in (
        [(1, 0, 9, "a"), (2, 1, 2, "stale"), (3, 7, 1, "b")],
        [(4, 7, 2, "c")],
    ):
        save(
            store,
            create_df(spark, WRITE_SCHEMA, *writes),
            "i/t",
            build_version_check_options("external"),
        )
        apply_writes_sequentially(state, writes, "external")
        assert_state(store, state)
        assert len(store.parts()) == 1


@pytest.mark.parametrize(
    "start, steps, end",
    [
        (-10, [2**63 - 1, 5], 2**63 - 6),
        (2**63 - 11, [-20, 20], 2**63 - 11),
        (2**63 - 11, [20, -20], None),
        (-(2**63), [-1, 1], None),
    ],
)
def test_counter_fails_only_when_running_total_overflows(
    spark, store, start, steps, end
):
    schema = "seq bigint, id int, n bigint"
    save(
        store,
        create_df(spark, schema, (0, 1, start)),
        "i/t",
        WriteOptions(**KEYED_WRITE_OPTIONS),
    )
    writes_df = create_df(
        spark, schema, *((seq, 1, step) for seq, step in enumerate(steps, 1))
    )
    options = WriteOptions(
        "update", script=Script({"n": add("n")}, {"n": "n"}), **KEYED_WRITE_OPTIONS
    )
    with (
        pytest.raises(PySparkException, match="overflows")
        if end is None
        else nullcontext()
    ):
        save(store, writes_df, "i/t", options)
    assert tuples(store.read("i/t"), "n") == [(start if end is None else end,)]


def test_skip_unchanged_preserves_version_of_unchanged_document(spark, store):
    schema = "id int, sizes map<string,int>"
    options = WriteOptions(id="id", skip_unchanged=True)
    save(store, create_df(spark, schema, (1, {"a": 1}), (2, {"a": 1})), "i/t", options)
    save(
        store,
        create_df(spark, schema, (1, {"a": 1}), (2, {"a": None}), (3, None)),
        "i/t",
        options,
    )
    assert tuples(store.read(), "id", "_version") == [(1, 1), (2, 2), (3, 1)]
