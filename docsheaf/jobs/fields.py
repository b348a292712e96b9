"""Jobs that select, prune and rename document fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.functions.coercion import Coercion
from docsheaf.functions.columns import array_or_empty
from docsheaf.functions.json_trees import prune_json
from docsheaf.functions.patterns import FieldFilter
from docsheaf.jobs.tables import log_documents, read_table, stored_documents
from docsheaf.operators.fields import FieldNames
from docsheaf.operators.json_reads import drop_unmapped, extract_paths, read_typed
from docsheaf.operators.search import nested_hits

MEDIA_ALIASES = {"added": "@added", "shelf": "&shelf", "city": "maker.address.city"}
MEDIA_ARRAYS = """tags array<string>, scores array<array<bigint>>,
    ratings array<struct<user:string,stars:bigint>>"""
MEDIA_PATHS = (
    "state",
    "maker.address",
    "maker.address.state",
    "maker.address.street",
    "ratings.stars",
    "tags",
)
LOG_MAPPING = """id string, `@timestamp` timestamp, service string, level string, message string,
    http struct<status:int,bytes:bigint>, user struct<id:string>"""


def read_field_patterns(
    spark: SparkSession,
    data_dir: str,
    include: Sequence[str] = ("title", "shipping", "maker.*", "ratings.*", "*.w"),
    exclude: Sequence[str] = ("*.description", "maker.address.building"),
) -> DataFrame:
    """Prune each document to leaf fields matching ``include`` and not under an ``exclude`` path."""
    pruned = prune_json(F.col("_source"), FieldFilter(include, exclude))
    return (
        _read_document_bodies(spark, data_dir)
        .withColumn("pruned", pruned)
        .select("doc_no", "pruned.kept_paths", "pruned.n_leaves", "pruned.doc")
    )


def rename_fields(
    spark: SparkSession, data_dir: str, aliases: Mapping[str, str] = MEDIA_ALIASES
) -> DataFrame:
    """Alias nested and special-character fields as columns, and reserialize the top-level ones."""
    names = FieldNames(aliases, lowercase=True)
    df = read_typed(
        _read_document_bodies(spark, data_dir),
        "added string, shelf string, city string, SKU string",
        names=names,
        coercion=Coercion(blank_as_null=False),
    ).withColumnRenamed("SKU", "sku")
    document = F.struct(*names.document_members(["added", "shelf", "sku"]))
    return df.withColumn("doc", F.to_json(document, {"ignoreNullFields": "false"}))


def read_as_arrays(
    spark: SparkSession, data_dir: str, schema: str = MEDIA_ARRAYS
) -> DataFrame:
    """Normalize fields that can be either single-valued or multi-valued to arrays."""
    coercion = Coercion(lenient=False, blank_as_null=False)
    return read_typed(_read_document_bodies(spark, data_dir), schema, coercion=coercion)


def drop_unmapped_fields(
    spark: SparkSession,
    data_dir: str,
    mapping: str = LOG_MAPPING,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Drop log event fields that are not in the mapping, and list the unmapped fields."""
    mapped = drop_unmapped(log_documents(spark, data_dir), mapping, keep_unmapped)
    return mapped.select("line_id", "unmapped", F.col("_source").alias("doc"))


def extract_json_paths(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = MEDIA_PATHS
) -> DataFrame:
    """Extract dotted paths from every document, distinguishing missing fields from nulls."""
    return extract_paths(_read_document_bodies(spark, data_dir), paths)


def read_nested_objects(
    spark: SparkSession, data_dir: str, min_salary: int = 100_000, skill: str = "design"
) -> DataFrame:
    """Return each company's headcount, payroll and employees matching the salary and skill."""

    def is_match(employee: Column) -> Column:
        return (employee.salary >= min_salary) & F.array_contains(
            employee.skills, skill
        )

    def project_hit(hit: Column) -> Column:
        return F.struct(
            *(hit[name].alias(name) for name in ("position", "full_name", "salary"))
        )

    payroll = F.aggregate(
        F.array_compact("employees.salary"),
        F.lit(None).cast("long"),
        lambda total, salary: F.coalesce(total, F.lit(0)) + salary,
    )
    return read_table(spark, data_dir, "companies").select(
        "company_id",
        F.array_size(F.array_compact(array_or_empty("employees"))).alias("n_employees"),
        payroll.alias("payroll"),
        F.transform(nested_hits(F.col("employees"), is_match), project_hit).alias(
            "matching"
        ),
    )


def _read_document_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_documents(spark, data_dir, spread=True).select("doc_no", "_source")
