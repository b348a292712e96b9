"""Test the shared DataFrame helpers: deduplication, sampling, work tables and skew-aware joins."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from docsheaf.llm.frames import (
    bounded_sample,
    deduplicate_documents,
    skew_aware_join,
    work_tables,
)
from tests.helpers import create_df, physical_plan, tuples


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "a", {"k": 1}), (1, "b", {"k": 2}), (1, "b", {"k": 3}), (1, None, None)]
    rows += [(2, None, None), (2, None, None), (None, "c", None)]
    for ordered_rows in (rows, rows[::-1]):
        docs_df = create_df(
            spark, "doc_id long, text string, tags map<string,int>", *ordered_rows
        )
        assert tuples(deduplicate_documents(docs_df)) == [
            (1, "b", [("k", 3)]),
            (2, None, None),
        ]


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "16")
    skewed_df = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "id + 1 AS value")
    joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], spread="id", how="left")
    by_partition = joined_df.groupBy(F.spark_partition_id())
    _, sizes, hot_key_counts = zip(
        *tuples(by_partition.agg(F.count("*"), F.expr("count_if(value = 1)")))
    )
    assert (
        sum(sizes) == 9_000
        and sum(hot_key_counts) == 3_000
        and max(hot_key_counts) < 1_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "key", ["id", "if(id % 3 = 0, 7, id)", "nullif(id % 3, 0) * 60"]
)
def test_skew_aware_join_matches_plain_join_and_shuffles_each_side_once(
    spark, set_conf, key, how
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(3_000).selectExpr(f"{key} AS key", "id")
    lookup_df = spark.range(100).selectExpr("int(id) AS key", "id + 1 AS value")
    joined_df = skew_aware_join(df, lookup_df, ["key"], spread="id", how=how)
    assert physical_plan(joined_df).count("Exchange hashpartitioning") == 2
    assert tuples(joined_df, "id", "value") == tuples(
        df.join(lookup_df, "key", how), "id", "value"
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        tuples(bounded_sample(spark.range(0, 5_000, 1, n), ["id"], 50)) for n in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 50
    assert bounded_sample(spark.range(30), ["id"], 50).count() == 30


def test_work_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with work_tables(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.parent.parent.exists()
