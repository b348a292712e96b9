"""Jobs that convert values between Spark types and their serialized document representation."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docsheaf.functions.encoding import Encoding
from docsheaf.functions.geo import read_point, read_shape
from docsheaf.functions.json_values import parse_objects
from docsheaf.jobs.tables import log_documents, read_table, stored_documents
from docsheaf.operators.fields import (
    Converters,
    FieldNames,
    blanks_to_null,
    convert_values,
)
from docsheaf.operators.hits import filter_by_pattern
from docsheaf.operators.json_reads import read_typed

COMPANY_CONVERTERS = Converters(
    by_path={
        "address.postcode": lambda postcode: F.substring(postcode, 1, 2),
        "employees.salary": lambda salary: salary - F.pmod(salary, F.lit(10_000)),
    },
    by_type={
        StringType: lambda text: F.translate(text, ascii_lowercase, ascii_uppercase)
    },
)


def coerce_types(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Coerce log event fields, including string-encoded ones, and list those that fail."""
    return read_typed(
        log_documents(spark, data_dir).select("line_id", "_source"),
        "status int, bytes bigint, took double, cached boolean",
        names=FieldNames({"status": "http.status", "bytes": "http.bytes"}),
        objects_only=True,
        bad_fields_as="bad_fields",
        strict=strict,
    )


def blank_as_null(
    spark: SparkSession, data_dir: str, enabled: bool = True
) -> DataFrame:
    """Convert blank strings to null in the free-text trip columns, including inside arrays."""
    columns = ["trip_id", "reason", "airport", "notes", "stops"]
    trips = read_table(spark, data_dir, "trips").select(*columns)
    return blanks_to_null(trips, enabled, count_as="n_blanked")


def parse_dates(
    spark: SparkSession, data_dir: str, path: str = "released"
) -> DataFrame:
    """Parse mixed epoch milliseconds and ISO strings as timestamps, keeping the raw value."""
    parsed, document = parse_objects(stored_documents(spark, data_dir, spread=True))
    value = document.at(path)
    date_format = (
        F.when(value.is_null | (F.col("raw") == ""), "missing")
        .when(F.isnull("released_at"), "invalid")
        .when(value.is_string, "iso")
        .otherwise("epoch")
    )
    with_dates = parsed.withColumns(
        {"released_at": value.instant, "raw": value.identifier}
    )
    return with_dates.select("doc_no", date_format.alias("form"), "released_at", "raw")


def encode_dates_and_scalars(
    spark: SparkSession, data_dir: str, decimals: str = "text"
) -> DataFrame:
    """Encode each company's dates, logo, revenue and padded code for storage."""
    companies = read_table(spark, data_dir, "companies")
    schema = companies.schema
    epoch = Encoding("epoch", decimals, padded=("short_code",))
    iso = Encoding("iso")
    return companies.select(
        "company_id",
        epoch.encode(schema["founded"]).alias("founded_ms"),
        iso.encode(schema["founded"]).alias("founded_iso"),
        epoch.encode(schema["audited_at"]).alias("audited_ms"),
        iso.encode(schema["audited_at"]).alias("audited_iso"),
        epoch.encode(schema["logo"]).alias("logo_base64"),
        epoch.encode(schema["revenue"]).alias("revenue_text"),
        epoch.encode(schema["short_code"]).alias("code"),
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each company as a JSON document with explicit nulls."""
    columns = [
        "company_id",
        "company_name",
        "audited_at",
        "logo",
        "address",
        "employees",
    ]
    companies = read_table(spark, data_dir, "companies").select(*columns)
    return companies.select(
        "company_id", Encoding().to_json(companies.schema).alias("doc")
    )


def reshape_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize address and employee structs both as positional arrays and as JSON objects."""
    employees = F.transform("employees", lambda employee: employee.dropFields("skills"))
    companies = read_table(spark, data_dir, "companies").withColumn(
        "employees", employees
    )
    schema = companies.select("address", "employees").schema
    styles = ("positional", "named")
    return companies.select(
        "company_id",
        *(Encoding(tuples=style).to_json(schema).alias(style) for style in styles),
    )


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each venue's location from any of the four geo-point encodings."""
    venues, venue = parse_objects(
        filter_by_pattern(stored_documents(spark, data_dir), "_all/venue")
    )
    return venues.select("doc_no", F.inline(F.array(read_point(venue["location"]))))


def geo_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each zone's area into coordinates whose nesting depth depends on the shape type."""
    zones, zone = parse_objects(
        filter_by_pattern(stored_documents(spark, data_dir), "_all/zone")
    )
    return zones.select("doc_no", F.inline(F.array(read_shape(zone["area"]))))


def custom_value_converters(
    spark: SparkSession, data_dir: str, converters: Converters = COMPANY_CONVERTERS
) -> DataFrame:
    """Apply custom value converters to each company, including its nested fields.

    The default converters truncate postcodes, bucket salaries and uppercase strings.
    """
    columns = ["company_id", "company_name", "address", "employees"]
    return convert_values(
        read_table(spark, data_dir, "companies").select(*columns), converters
    )
