"""Search jobs. Multi-search jobs use a single scan and return one row per search and hit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsheaf.errors import check_choice
from docsheaf.functions.analysis import StemmingAnalyzer
from docsheaf.functions.columns import with_column_computed_once
from docsheaf.functions.languages import LANGUAGES
from docsheaf.jobs.tables import read_table
from docsheaf.operators.filter_modes import FILTER_MODES, sql_filter
from docsheaf.operators.search import (
    SearchFields,
    count_matching,
    match_all,
    matched_query_names,
    multi_search,
    search,
)

# Query text for each language analyzer.
LANGUAGE_SEARCHES = {
    "english": "the things on a hero",
    "french": "les eaux de la vie",
    "german": "die Einheiten und der Verein",
    "spanish": "las raciones de la gata",
}


def search_count_by_language(
    spark: SparkSession, data_dir: str, prefix: str = "th", min_chars: int = 200
) -> DataFrame:
    """Count documents per language that match a prefix query and meet the minimum length."""
    documents = read_table(spark, data_dir, "documents")
    fields = SearchFields(documents)
    meets_min_length = fields["n_chars"].in_range(gte=min_chars)
    return (
        search(documents, fields["text"].prefix(prefix), filters=[meets_min_length])
        .groupBy("lang")
        .agg(F.count("*").alias("n_docs"), F.sum("n_chars").alias("total_chars"))
    )


def search_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips by exact term, by analyzed match and by null-safe equality."""
    trips, fields = _read_trips(spark, data_dir)
    return _search_trips(
        trips,
        term_lower=fields["airport"].term("qza"),
        term_upper=fields["airport"].term("QZA"),
        term_keyword=fields["trip_tag"].term("long-haul"),
        match_text=fields["reason"].match("Industry CAFÉ"),
        match_array=fields["stops"].match("Port Zarnik"),
        null_safe_value=fields["participants"].equal_null_safe(3),
        null_safe_null=fields["participants"].equal_null_safe(None),
    )


def search_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips by open and closed ranges of numbers, dates, keywords and array elements."""
    trips, fields = _read_trips(spark, data_dir)
    return _search_trips(
        trips,
        party=fields["participants"].in_range(gt=3, lte=10),
        open_low=fields["participants"].in_range(gte=None, lte="9"),
        half_year=fields["trip_date"].in_range(gte="2024-01-01", lt="2024-07-01"),
        fare=fields["fares"].in_range(gte=500, lt=600),
        keyword=fields["trip_tag"].in_range(gte="long-haul", lt="red"),
    )


def search_in_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips using IN lists, which may contain nulls, duplicates and mixed types."""
    trips, fields = _read_trips(spark, data_dir)
    return _search_trips(
        trips,
        numbers=fields["participants"].in_terms([2, 3, 3, None, 12]),
        dates=fields["trip_date"].in_terms(
            ["2024-01-01T00:00:00Z", "2024-07-01T00:00:00Z"]
        ),
        keywords=fields["trip_tag"].in_terms(["charter", "Long-Haul"]),
        array=fields["fares"].in_terms([0, 550]),
        analyzed=fields["airport"].in_match(["VXQ", "zqo XJA"]),
        mixed=fields["participants"].in_match([4, "many", "5"]),
        only_null=fields["participants"].in_terms([None]),
    )


def count_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips with present and missing values for each field."""
    trips, fields = _read_trips(spark, data_dir)
    field_names = trips.drop("trip_id").columns
    queries = {
        "n_all": match_all(),
        **{name: fields[name].exists() for name in field_names},
    }
    counts = count_matching(trips, queries).unpivot(
        "n_all", field_names, "field", "n_exists"
    )
    n_missing = F.col("n_all") - F.col("n_exists")
    return counts.select("field", "n_all", "n_exists", n_missing.alias("n_missing"))


def search_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine conditions with AND, OR and NOT. NOT also matches trips that lack the field."""
    trips, fields = _read_trips(spark, data_dir)
    is_industry = fields["reason"].term("industry")
    is_group = fields["participants"].in_range(gte=5)
    via_qza = fields["airport"].term("qza")
    has_high_fare = fields["fares"].in_range(gt=1000)
    searches = {
        "and": is_industry & is_group,
        "or": is_industry | via_qza,
        "not": ~is_group,
        "not_array": ~has_high_fare,
        "nested": (is_industry | (is_group & via_qza)) & ~(via_qza & has_high_fare),
    }
    return _search_trips(trips, **searches)


def search_wildcards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with a term that starts with, ends with or contains a literal string."""
    trips, fields = _read_trips(spark, data_dir)
    return _search_trips(
        trips,
        prefix=fields["notes"].prefix("Harb"),
        prefix_strict=fields["notes"].prefix("Harb", strict=True),
        suffix=fields["notes"].suffix("port"),
        contains=fields["reason"].contains("US"),
        prefix_array=fields["stops"].prefix("BRÜ"),
        keyword_strict=fields["trip_tag"].prefix("Long", strict=True),
        keyword_star=fields["trip_tag"].contains("*"),
    )


def search_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search across all descriptive trip fields for terms and wildcard patterns."""
    trips, fields = _read_trips(spark, data_dir)
    field_names = ["reason", "airport", "trip_tag", "stops", "participants", "notes"]
    any_term = fields.free_text(["Ferry", "me*"], field_names)
    return _search_trips(
        trips,
        any=any_term,
        all=fields.free_text(
            ["industry", "velmo", "q?a"], field_names, require_all=True
        ),
        named=fields.free_text(["harbor", "12"], ["notes", "participants"]),
        filtered=any_term & fields["trip_date"].in_range(gte="2024-01-01"),
    )


def search_language_analyzer(
    spark: SparkSession, data_dir: str, searches: Mapping[str, str] = LANGUAGE_SEARCHES
) -> DataFrame:
    """Search all documents with language analyzers that apply stemming and remove stop words.

    Returns one row per search and hit, with the matched word forms and the match count.

    Args:
        searches: Query text keyed by analyzer name. A document's ``lang`` does not affect matching.
    """
    match_structs = []
    for name, text in searches.items():
        check_choice("language analyzer", name, LANGUAGES)
        analyzer = StemmingAnalyzer(LANGUAGES[name])
        words = analyzer.words_with_terms(F.col("text"), analyzer.terms(text)).alias(
            "words"
        )
        match_structs.append(
            F.struct(F.lit(name).alias("analyzer"), F.lit(text).alias("query"), words)
        )
    return (
        read_table(spark, data_dir, "documents", spread=True)
        .select("doc_id", "lang", F.inline(F.array(*match_structs)))
        .filter(F.array_size("words") > 0)
        .withColumn("matched_forms", F.sort_array(F.array_distinct("words")))
        .withColumn("n_matches", F.array_size("words"))
        .drop("words")
    )


def filter_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips matching each predicate in the SQL, search, combined and strict modes."""
    trips, fields = _read_trips(spark, data_dir)
    predicates = {
        "equals": (fields["airport"], "equals", "QZA"),
        "in": (fields["airport"], "in", ["QZA", "VXQ"]),
        "starts": (fields["airport"], "starts_with", "Q"),
        "ends": (fields["airport"], "ends_with", "A"),
        "contains": (fields["reason"], "contains", "us"),
        "phrase": (fields["reason"], "contains", "family v"),
    }

    def build_stats(name: str, mode: str) -> Column:
        matched_id = F.when(sql_filter(*predicates[name], mode), F.col("trip_id"))
        return F.struct(
            F.lit(name).alias("predicate"),
            F.lit(mode).alias("mode"),
            F.count(matched_id).alias("n_docs"),
            F.max(matched_id).alias("max_trip_id"),
        )

    case_stats = F.array(
        *(build_stats(name, mode) for name in predicates for mode in FILTER_MODES)
    )
    return trips.agg(case_stats.alias("cases")).select(F.inline("cases"))


def matched_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run several named queries and list the matching query names for each hit."""
    trips, fields = _read_trips(spark, data_dir)
    queries = {
        "industry": fields["reason"].term("industry"),
        "delayed": fields["notes"].prefix("delay"),
        "group": fields["participants"].in_range(gte=10),
        "no_reason": fields["reason"].missing(),
        "via_velmo": fields["stops"].term("velmo"),
    }
    matched = with_column_computed_once(trips, "matched", matched_query_names(queries))
    return matched.filter(F.array_size("matched") > 0).select("trip_id", "matched")


def _read_trips(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SearchFields]:
    trips = read_table(spark, data_dir, "trips")
    return trips, SearchFields(trips, keywords=["trip_tag"])


def _search_trips(trips: DataFrame, **searches: Column) -> DataFrame:
    return multi_search(trips, searches, "search").select("search", "trip_id")
