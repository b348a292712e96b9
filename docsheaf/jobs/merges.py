"""Jobs that apply a batch of keyed writes to a stored collection using different merge strategies.

The artist jobs start from the stored artists, apply writes in ``seq`` order, deduplicate
redelivered writes, quarantine rejected ones, and read back the result. With
``on_reject="abort"`` a rejected write fails the job before anything changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.documents import KEY_COLUMNS
from docsheaf.functions.coercion import Coercion
from docsheaf.functions.json_values import leaf_paths, parse_objects
from docsheaf.jobs.tables import (
    ARTISTS,
    artist_documents,
    as_documents,
    metadata,
    open_store,
    read_table,
    stored_documents,
)
from docsheaf.operators.json_reads import read_typed
from docsheaf.operators.relations import union_collections
from docsheaf.operators.routing import Route
from docsheaf.operators.scripts import Script, add, assign, greatest, union
from docsheaf.plans.saving import Saved, save
from docsheaf.plans.write_options import WriteOptions
from docsheaf.resources import ALL_INDICES
from docsheaf.runtime import run_concurrently

ARTIST_WRITES = WriteOptions(
    id="artist_id",
    order="seq",
    redelivered=True,
    include=["artist_id", "artist_name", "links.*", "tags"],
    on_reject="warn",
)


def merge_replace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Insert new artists and fully replace existing ones, with last-write-wins semantics."""
    return _flatten_artists(
        _apply_writes(spark, data_dir, out_dir, on_reject=on_reject).read()
    )


def merge_create(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Insert only artists whose id is new, and count all other writes as conflicts."""
    result = _apply_writes(
        spark, data_dir, out_dir, operation="create", on_reject=on_reject
    )
    artists = _flatten_artists(result.read()).join(
        _count_conflicts(result), "artist_id", "left"
    )
    return artists.fillna(0, ["n_conflicts"])


def merge_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Merge names, links and tags into existing artists, and reject writes to unknown ids."""
    result = _apply_writes(
        spark, data_dir, out_dir, operation="update", on_reject=on_reject
    )
    return _flatten_artists(result.read())


def merge_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Merge names, links and tags into existing artists, and insert new ones."""
    result = _apply_writes(
        spark, data_dir, out_dir, operation="upsert", on_reject=on_reject
    )
    return _flatten_artists(result.read())


def merge_upsert_skip_nulls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Upsert sparse writes, keeping the latest non-null value of each field."""
    result = _apply_writes(
        spark,
        data_dir,
        out_dir,
        operation="upsert",
        skip_nulls=True,
        on_reject=on_reject,
    )
    return _flatten_artists(result.read())


def merge_json_patches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Upsert JSON patches into the stored documents, deep-merging nested objects."""
    store = open_store(spark, out_dir)
    store.replace(ALL_INDICES, stored_documents(spark, data_dir))
    patches = as_documents(read_table(spark, data_dir, "doc_patches"))
    options = WriteOptions(
        "upsert", json="patch_json", id="_id", order="_seq", on_reject=on_reject
    )
    result = save(store, patches.withColumnRenamed("seq", "_seq"), Route.own(), options)
    merged, document = parse_objects(result.read(ALL_INDICES))
    return merged.select(
        *metadata(*KEY_COLUMNS, "_version"),
        F.when(document.is_object, F.col("_source")).otherwise("{}").alias("doc"),
        leaf_paths(document, F.col("_source")).alias("paths"),
        document["state"].string.alias("state"),
        document.at("maker.address.city").string.alias("city"),
    )


def script_increment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Increment counters, once with field-bound parameters and once with literal overrides."""
    root = open_store(spark, out_dir).root
    script = Script(
        {"touches": add("p1"), "plays": add("p2")}, {"p1": F.lit(1), "p2": "plays"}
    )
    scripts = {
        "fields": script,
        "literal": replace(script, literal_params={"p1": 1, "p2": 2}),
    }

    def run_script(binding: str) -> DataFrame:
        options = {"operation": "update", "script": scripts[binding]}
        return _apply_writes(spark, data_dir, root / binding, **options).read()

    results = run_concurrently(
        spark, [partial(run_script, binding) for binding in scripts]
    )
    return (
        union_collections(dict(zip(scripts, results)), "binding")
        .fillna(0, ["touches"])
        .select("binding", "artist_id", "touches", "plays", *metadata("_version"))
    )


def script_union_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the tags of each write with the artist's existing tags."""
    script = Script({"tags": union("more")}, {"more": "tags"})
    result = _apply_writes(spark, data_dir, out_dir, operation="update", script=script)
    return result.read().select("artist_id", "tags", *metadata("_version"))


def script_upsert_counter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the first write for a new artist; otherwise increment counters and replace tags."""
    script = Script(
        {"plays": add("plays"), "tags": assign("tags"), "touches": add("one")},
        {"plays": "plays", "tags": "tags", "one": F.lit(1)},
    )
    columns = ["artist_id", "artist_name", "tags", "plays"]
    result = _apply_writes(
        spark, data_dir, out_dir, operation="upsert", script=script, include=columns
    )
    return (
        result.read()
        .fillna(0, ["touches"])
        .select(*columns, "touches", *metadata("_version"))
    )


def script_upsert_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert each user's first log event as JSON, and apply later events as scripted updates.

    The script unions the tags and keeps the maximum ``took``. Lines without a user id are
    quarantined.
    """
    schema = "tags array<string>, took double"
    script = Script(
        {"tags": union("tags"), "took": greatest("took")},
        {"tags": "tags", "took": "took"},
        json_types=schema,
    )
    options = WriteOptions(
        "upsert",
        json="payload",
        id="user.id",
        order="line_id",
        script=script,
        on_reject="warn",
    )
    lines = read_table(spark, data_dir, "log_feed", spread=True).select(
        "line_id", "payload"
    )
    users = save(open_store(spark, out_dir), lines, "logs/user", options).read()
    return read_typed(users, schema, coercion=Coercion(blank_as_null=False)).select(
        *metadata("_id", "_version"),
        F.col("line_id").alias("first_line_id"),
        "tags",
        "took",
    )


def version_guarded_writes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version_types: Sequence[str] = ("external", "external_gte", "force"),
) -> DataFrame:
    """Apply writes under each external version type, counting rejected stale ones as conflicts."""
    root = open_store(spark, out_dir).root
    write_counts = (
        read_table(spark, data_dir, "artist_updates")
        .dropna(subset=["artist_id", "doc_version"])
        .groupBy("artist_id")
        .agg(F.count_distinct("seq").alias("n_writes"))
    )

    def run(version_type: str) -> DataFrame:
        options = {"version": "doc_version", "version_type": version_type}
        result = _apply_writes(spark, data_dir, root / version_type, **options)
        return result.read().join(_count_conflicts(result), "artist_id", "left")

    results = run_concurrently(
        spark, [partial(run, version_type) for version_type in version_types]
    )
    return (
        union_collections(dict(zip(version_types, results)), "version_type")
        .join(write_counts, "artist_id", "left")
        .fillna(0, ["n_writes", "n_conflicts"])
        .select(
            "version_type",
            "artist_id",
            "artist_name",
            *metadata("_version"),
            F.col("_seq").alias("last_seq"),
            (F.col("n_writes") - F.col("n_conflicts")).alias("n_accepted"),
            "n_conflicts",
        )
    )


def version_internal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accept only writes that match the current version, and return the outcome of each write."""
    result = _apply_writes(
        spark, data_dir, out_dir, version="doc_version", version_type="internal"
    )
    rejected = result.rejected().select(
        F.col("_seq").alias("seq"), "_reason", "_found_version"
    )
    writes = read_table(spark, data_dir, "artist_updates").select(
        "seq", "artist_id", "doc_version"
    )
    reason = F.col("_reason")
    outcome = (
        F.when(reason.isNull(), "accepted")
        .when(reason == "conflict", "conflict")
        .when(reason == "missing_document", "missing")
        .otherwise("invalid")
    )
    version = F.when(reason.isNull(), F.col("doc_version") + 1).otherwise(
        F.col("_found_version")
    )
    return (
        writes.dropDuplicates(["seq"])
        .join(rejected.dropDuplicates(["seq"]), "seq", "left")
        .select(
            "seq", "artist_id", outcome.alias("outcome"), version.alias("version_after")
        )
    )


def update_versioned(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Update an artist only if the write matches its current version (optimistic locking)."""
    options = {
        "operation": "update",
        "version": "doc_version",
        "version_type": "internal",
    }
    result = _apply_writes(spark, data_dir, out_dir, on_reject=on_reject, **options)
    baseline = artist_documents(spark, data_dir).selectExpr(
        "artist_id", "_version AS old_version"
    )
    return (
        _flatten_artists(result.read(), F.col("_seq").alias("last_seq"))
        .join(baseline, "artist_id")
        .withColumn("n_accepted", F.col("doc_version") - F.col("old_version"))
        .drop("old_version")
        .join(_count_conflicts(result), "artist_id", "left")
        .fillna(0, ["n_conflicts"])
    )


def _apply_writes(
    spark: SparkSession, data_dir: str, out_dir: object, **options: object
) -> Saved:
    write_options = replace(ARTIST_WRITES, **options)
    store = open_store(spark, out_dir)
    artists = artist_documents(spark, data_dir)
    writes = read_table(spark, data_dir, "artist_updates")
    return save(store, writes, ARTISTS, write_options, mode="overwrite", base=artists)


def _flatten_artists(artists: DataFrame, *extras: Column) -> DataFrame:
    links = ["links.url", "links.picture", "links.feed"]
    return artists.select(
        "artist_id",
        "artist_name",
        "genre",
        *links,
        "tags",
        "plays",
        *metadata("_version"),
        *extras,
    )


def _count_conflicts(result: Saved) -> DataFrame:
    conflicts = result.rejected().filter(F.col("_reason") == "conflict")
    artist_id = F.col("_id").cast("long").alias("artist_id")
    return conflicts.groupBy(artist_id).agg(F.count("*").alias("n_conflicts"))
