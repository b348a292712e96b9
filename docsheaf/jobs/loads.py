"""Jobs that load raw text and JSON into collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.jobs.tables import (
    log_documents,
    metadata,
    open_store,
    read_table,
    received_before,
)
from docsheaf.operators.mappings import (
    infer_first_value_mapping,
    with_fields,
    with_type_mismatches,
)
from docsheaf.operators.rejects import restore_original_rows
from docsheaf.operators.relations import union_all
from docsheaf.plans.saving import save
from docsheaf.plans.write_options import WriteOptions
from docsheaf.resources import resource_name
from docsheaf.runtime import cached
from docsheaf.sources.delimited import DelimitedFormat

ARTIST_EXPORT = DelimitedFormat(cells="\t", elements=",", keys=":")


def load_delimited_artists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Load a TSV export into radio/artists, keeping the last line for each id.

    Lines with no numeric id, no name or an invalid timestamp are quarantined with their raw text.
    """
    parsed = ARTIST_EXPORT.parse(
        read_table(spark, data_dir, "artist_lines"),
        "artist_id bigint, artist_name string, url string, picture string, listed_at timestamp",
        line="raw_line",
        required=["artist_id", "artist_name"],
    )
    artists = parsed.withColumn("links", F.struct("url", "picture")).drop(
        "url", "picture"
    )
    options = WriteOptions(
        id="artist_id",
        order="line_no",
        late=True,
        exclude=["raw_line"],
        on_reject=on_reject,
    )
    result = save(open_store(spark, out_dir), artists, "radio/artists", options)
    return result.read().select(
        "artist_id", "artist_name", "links", "listed_at", "line_no"
    )


def load_compound_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite a collection with an export's array and map columns; invalid values become null."""
    parsed = ARTIST_EXPORT.parse(
        read_table(spark, data_dir, "artist_lines", spread=True),
        """rid bigint, name string, url string, picture string, time string,
        mapids array<bigint>, rdata map<bigint,string>""",
        line="raw_line",
    )
    df = parsed.select("line_no", "rid", "mapids", "rdata")
    result = save(open_store(spark, out_dir), df, "radio/compound", mode="overwrite")
    return result.read().select(
        "line_no", "rid", "mapids", F.map_entries("rdata").alias("rdata")
    )


def load_json_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_reject: str = "warn",
) -> DataFrame:
    """Store log payloads verbatim, keyed by their ``id`` field, keeping the last line per id."""
    lines = read_table(spark, data_dir, "log_feed", spread=True).select(
        "line_id", "payload"
    )
    options = WriteOptions(
        json="payload", id="id", order="line_id", on_reject=on_reject
    )
    result = save(open_store(spark, out_dir), lines, "logs/line", options)
    return result.read().select(
        *metadata("_id"),
        "line_id",
        F.col("_source").alias("doc"),
        *metadata("_version"),
    )


def load_logs_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = "logs/{@timestamp:YYYY.MM.dd}",
    on_reject: str = "warn",
) -> DataFrame:
    """Deduplicate log events and route them to daily resources by UTC event time."""
    lines = read_table(spark, data_dir, "log_feed", spread=True).drop("received_at")
    options = WriteOptions(
        json="payload",
        id="id",
        timestamp="@timestamp",
        order="line_id",
        late=True,
        on_reject=on_reject,
    )
    result = save(open_store(spark, out_dir), lines, target, options)
    return result.read().select(
        resource_name().alias("resource"),
        *metadata("_id"),
        "line_id",
        "host_name",
        F.col("_timestamp").alias("event_time"),
    )


def load_json_auto_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load logs, inferring each field's type from its first value and rejecting type mismatches.

    The mapping is saved to mappings/logs and enforced on later loads into the same store. Returns
    one row per line with an accepted flag and the paths of any mismatched fields.
    """
    store = open_store(spark, out_dir)
    existing_mapping = (
        None if store.is_empty("mappings/logs") else store.read("mappings/logs")
    )
    reason = F.when(F.isnull("misfits"), "bad_json").when(
        F.array_size("misfits") > 0, "misfit"
    )
    with cached(
        with_fields(log_documents(spark, data_dir)["line_id", "_source"])
    ) as parsed:
        inferred_mapping = infer_first_value_mapping(
            parsed, "line_id", existing_mapping
        )
        mapping = save(
            store, inferred_mapping, "mappings/logs", mode="overwrite"
        ).read()
        validated = with_type_mismatches(parsed, mapping, "line_id").withColumn(
            "_reason", reason
        )
        result = save(store, validated, "logs/mapped", WriteOptions(on_reject="warn"))

    def select_status(df: DataFrame, accepted: bool) -> DataFrame:
        return df.select("line_id", F.lit(accepted).alias("accepted"), "misfits")

    rejected = restore_original_rows(
        result.rejected(), "line_id bigint, misfits array<string>"
    )
    return select_status(result.read(), True).union(select_status(rejected, False))


def save_with_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load logs received before 2025, run a catch-up load, and return metrics for each write.

    The catch-up load resends every line, so events that are already stored count as conflicts.
    """
    store = open_store(spark, out_dir)
    lines = read_table(spark, data_dir, "log_feed", spread=True)
    options = WriteOptions(
        "create", json="payload", id="id", order="line_id", on_reject="warn"
    )
    reports = []
    for name, df in {
        "initial": lines.filter(received_before(2025)),
        "catch_up": lines,
    }.items():
        result = save(
            store, df.select("line_id", "payload"), "logs/event", options, figures=True
        )
        metrics = [
            F.lit(n).cast("long").alias(key)
            for key, n in result.figures._asdict().items()
        ]
        stored_count = result.read().agg(F.count("*").alias("n_stored"))
        reports.append(
            stored_count.select(F.lit(name).alias("write_name"), *metrics, "n_stored")
        )
    return union_all(reports)
