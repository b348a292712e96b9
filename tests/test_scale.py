"""Tests for query plan properties that matter on large and skewed data."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from docsheaf import WriteOptions, save
from docsheaf.documents import empty_documents
from docsheaf.functions.json_values import parse_objects
from docsheaf.jobs.registry import all_jobs
from docsheaf.jobs.tables import stored_documents
from docsheaf.operators.guards import split_by_existence
from docsheaf.operators.hot_keys import HOT_ROWS_SETTING
from docsheaf.operators.relations import (
    TASK_ROWS_SETTING,
    cogroup,
    cogroup_in_pages,
    nest,
)
from docsheaf.plans.merging import apply_writes
from docsheaf.sources.bulk_files import BulkFormat
from tests.helpers import physical_plan, tuples

JOBS = all_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "search_all_fields",
        "matched_queries",
        "blank_as_null",
        "geo_shapes",
        "read_as_json",
    ],
)
def test_row_wise_jobs_scan_once_without_shuffles_or_python_udfs(
    spark, sample_dir, name
):
    plan = physical_plan(JOBS[name](spark, sample_dir))
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan
    )


def test_projection_prunes_unused_nested_fields(spark, sample_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1_000)
    plan = physical_plan(JOBS["read_projected_fields"](spark, sample_dir))
    assert "links:struct<picture:string>" in plan and "genre" not in plan


def test_per_shard_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = physical_plan(JOBS["limit_per_shard"](spark, sample_dir))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_json_load_parses_once_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    options = WriteOptions(json="payload", id="id", order="line_id")
    logs_df = spark.read.parquet(str(sample_dir / "log_feed.parquet"))
    plan = physical_plan(
        apply_writes(empty_documents(spark), options.address(logs_df, "i/t"), options)
    )
    assert plan.count("parseJson") == plan.count("Exchange") == 1
    assert "partial_max_by" in plan.partition("Exchange")[2]


def test_unordered_bulk_export_parses_once_and_does_not_shuffle(spark, sample_dir):
    parsed_df, document = parse_objects(stored_documents(spark, sample_dir))
    checked_df = parsed_df.withColumn(
        "_reason", F.when(~document.is_object, "bad_json")
    )
    plan = physical_plan(BulkFormat().files(checked_df))
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["infer_mapping", "mapping_conflicts", "read_field_patterns"]
)
def test_documents_are_traversed_in_python_only_once(spark, sample_dir, name):
    assert physical_plan(JOBS[name](spark, sample_dir)).count("walk_documents(") == 1


def test_merge_json_patches_parses_once_per_scan_without_python_udfs(spark, sample_dir):
    plan = physical_plan(JOBS["merge_json_patches"](spark, sample_dir))
    assert plan.count("parseJson") == plan.count("FileScan") and "Python" not in plan


def test_write_parallelism_scales_with_resource_size(spark, store, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    kind = F.when(F.col("id") % 1_000 == 0, "small").otherwise("hot")
    df = spark.range(0, 40_000, 1, 8).withColumn(
        "text", F.expr("sha2(string(id), 256)")
    )
    save(store, df.withColumn("kind", kind), "i/{kind}")
    assert len(store.read("i/hot").inputFiles()) == 8
    assert len(store.read("i/small").inputFiles()) == 1


@pytest.mark.parametrize("hot_id, n_known", [(0, 3_066), (-1, 66)])
def test_hot_key_updates_avoid_partition_skew_without_aqe(
    spark, set_conf, hot_id, n_known
):
    set_conf(HOT_ROWS_SETTING, 100)
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    resource_exprs = ["'i' AS _index", "'t' AS _type"]
    stored_df = spark.range(100).selectExpr(*resource_exprs, "string(id) AS _id")
    writes_df = spark.range(0, 9_000, 1, 8).selectExpr(
        *resource_exprs,
        f"string(if(id % 3 = 0, {hot_id}, id)) AS _id",
        "id AS _seq",
        "id",
    )
    for df, expected_count in zip(
        split_by_existence(stored_df, writes_df), (n_known, 9_000 - n_known)
    ):
        _, partition_sizes = zip(*tuples(df.groupBy(F.spark_partition_id()).count()))
        assert sum(partition_sizes) == expected_count and max(partition_sizes) < 1_000


def test_hot_key_pages_stay_near_target_size(spark):
    df = spark.range(9_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    pages_df = cogroup_in_pages({"bag": df}, "key", 300).filter("key IS NULL")
    page_sizes = [size for (size,) in tuples(pages_df, F.array_size("bag"))]
    assert len(page_sizes) == 10 and sum(page_sizes) == 3_000 and max(page_sizes) < 400


@pytest.mark.parametrize(
    "bag_up",
    [
        lambda parents_df, children_df: nest(parents_df, children_df, "id", "bag"),
        lambda _, children_df: cogroup({"bag": children_df}, "id"),
        lambda _, children_df: cogroup_in_pages({"bag": children_df}, "id", 10),
    ],
    ids=["nest", "cogroup", "cogroup_in_pages"],
)
def test_grouping_keeps_partition_size_bounded_as_input_grows(spark, set_conf, bag_up):
    set_conf(TASK_ROWS_SETTING, 1_000)
    for n_parents in (2_000, 10_000):
        children_df = spark.range(4 * n_parents).selectExpr(
            "id div 4 AS id", "3 - id % 4 AS n"
        )
        grouped_df = bag_up(spark.range(n_parents), children_df)
        ids, child_values, partition_ids = zip(
            *tuples(grouped_df, "id", "bag.n", F.spark_partition_id())
        )
        assert list(zip(ids, child_values)) == [
            (n, [0, 1, 2, 3]) for n in range(n_parents)
        ]
        assert 4 * max(Counter(partition_ids).values()) < 1_500


@pytest.mark.parametrize("partitions", [2, 2_000])
def test_nest_shuffles_children_only_once(spark, set_conf, partitions):
    set_conf(TASK_ROWS_SETTING, 10)
    set_conf("spark.sql.shuffle.partitions", partitions)
    parents_df = spark.range(1_000).withColumn("name", F.col("id").cast("string"))
    children_df = spark.range(4_000).selectExpr("id div 4 AS id", "id AS n")
    plan = physical_plan(nest(parents_df, children_df, "id", "bag"))
    # One shuffle each for the parents, their keys and the children.
    assert re.findall(r"Exchange \w+\(.*, (\d+)\)", plan) == ["500"] * 3


@pytest.mark.parametrize(
    "target, key", [("i/t", None), ("i/{kind}", None), ("i/{kind}", "id")]
)
def test_task_retries_do_not_lose_or_duplicate_documents(spark, store, target, key):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 30_000, 1, 2).withColumn("kind", F.col("id") % 3)
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    stored_df = save(
        store, flaky_df, target, WriteOptions(id=key, on_reject="ignore")
    ).read()
    counts_df = stored_df.agg(
        F.count("*"), F.count_distinct("id"), F.count_distinct("_id")
    )
    assert tuples(counts_df) == [(30_000, 30_000, 30_000)]
