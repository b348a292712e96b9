"""Tests for search predicates and analyzers."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fnmatch import fnmatchcase
from itertools import product

import pytest
from pyspark.sql import functions as F

from docsheaf import SearchFields
from docsheaf.errors import SettingsError
from docsheaf.functions.languages import LANGUAGES
from docsheaf.operators.search import multi_search, nested_hits
from tests.helpers import create_df, physical_plan, records, tuples, values
from tests.plain_rules import tokens


def matching(df, **queries):
    """Map each query name to the `n` values of its matching rows."""
    hits = tuples(multi_search(df, queries, "search"), "n", "search")
    return {
        name: [n for n, matched_query in hits if matched_query == name]
        for name in queries
    }


def test_wildcard_agrees_with_per_token_fnmatch(spark):
    texts = ["".join(chars) for chars in product("aB -\U00020bb7", repeat=3)]
    patterns = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product("ab*?", repeat=length)
    ]
    df = create_df(spark, "n int, text string", *enumerate(texts))
    field = SearchFields(df)["text"]
    hits_by_query = matching(
        df, **{pattern: field.wildcard(pattern) for pattern in patterns}
    )
    for pattern in patterns:
        is_hit = [
            any(fnmatchcase(token, pattern) for token in tokens(text)) for text in texts
        ]
        assert hits_by_query[pattern] == [
            n for n in range(len(texts)) if is_hit[n]
        ], pattern


def test_contains_treats_special_characters_as_literals(spark):
    tags = ["a*b", "a%b", "a_b", "a\\b", "a?b", "a\nb"]
    df = create_df(spark, "n int, tag string", *enumerate(tags))
    field = SearchFields(df, keywords=["tag"])["tag"]
    hits_by_query = matching(df, **{char: field.contains(char) for char in "*%_\\?\n"})
    assert list(hits_by_query.values()) == [[0], [1], [2], [3], [4], [5]]
    assert matching(df, one=field.wildcard("a?b"))["one"] == [0, 1, 2, 3, 4, 5]


def test_queries_support_any_or_all_terms_and_long_term_lists(spark):
    texts = [["Red fox"], ["red", "hen"], None]
    df = create_df(spark, "n int, text array<string>", *enumerate(texts))
    field = SearchFields(df)["text"]
    assert matching(
        df,
        either=field.match("FOX, hen"),
        both=field.match("red hen", require_all=True),
        nothing=field.match("!?", require_all=True),
        two_words_as_a_term=field.term("red fox"),
        long_list=field.in_terms([*map(str, range(50)), "fox", "Hen"]),
        negated=~field.term("fox"),
    ) == {
        "either": [0, 1],
        "both": [1],
        "nothing": [],
        "two_words_as_a_term": [],
        "long_list": [0],
        "negated": [1, 2],
    }


def test_query_arguments_are_cast_to_field_type(spark):
    midnight = datetime(2024, 1, 1)
    schema = "n int, at timestamp, local timestamp_ntz, day date, price decimal(5,2), ok boolean"
    row = (
        0,
        midnight.replace(tzinfo=UTC),
        midnight,
        date(2024, 1, 1),
        Decimal("0.10"),
        True,
    )
    df = create_df(spark, schema, row)
    fields = SearchFields(df)
    queries = {
        f"{name} {bound}": fields[name].in_range(gte=bound, lte=bound)
        for name in ("at", "local", "day")
        for bound in ("2024-01-01T02:00:00+02:00", 1_704_067_200_000, date(2024, 1, 1))
    }
    queries |= {"price": fields["price"].term("0.1"), "ok": fields["ok"].match("TRUE")}
    assert all(hits == [0] for hits in matching(df, **queries).values())
    with pytest.raises(SettingsError, match="soon"):
        fields["at"].in_range(gt="soon")


def test_path_queries_match_across_array_elements_but_nested_queries_do_not(spark):
    staff = [{"pay": 9, "skills": ["sales"]}, None, {"pay": 1, "skills": ["design"]}]
    df = create_df(
        spark, "n int, staff array<struct<pay:int,skills:array<string>>>", (0, staff)
    )
    fields = SearchFields(df)
    cross_element_query = fields["staff.pay"].in_range(gt=5) & fields[
        "staff.skills"
    ].term("design")
    assert matching(df, mixed=cross_element_query) == {"mixed": [0]}
    designers = nested_hits(
        F.col("staff"), lambda x: F.array_contains(x.skills, "design")
    )
    assert values(df, designers) == [[{"pay": 1, "skills": ["design"], "position": 2}]]


def test_free_text_searches_all_fields_by_default(spark):
    schema = "n int, _id string, box struct<note:string>, sizes array<int>"
    df = create_df(
        spark, schema, (0, "meta", {"note": "Ferry"}, [12]), (1, "x", None, [120])
    )
    fields = SearchFields(df)
    assert matching(
        df,
        both=fields.free_text(["ferry", "12"], require_all=True),
        number_pattern=fields.free_text(["12*"]),
        metadata=fields.free_text(["meta"]),
        stemmed=fields.free_text(
            ["the", "ferries"], require_all=True, analyzer="english"
        ),
    ) == {"both": [0], "number_pattern": [0, 1], "metadata": [], "stemmed": [0]}
    for kwargs in ({"lenient": False}, {"fields": ["nope"]}, {"analyzer": "klingon"}):
        with pytest.raises(SettingsError):
            fields.free_text(["ferry"], **kwargs)


def test_simple_predicates_are_pushed_down_to_parquet_scan(spark, sample_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1_000)
    trips_df = spark.read.parquet(str(sample_dir / "trips.parquet"))
    fields = SearchFields(trips_df, keywords=["trip_tag"])
    query = fields["trip_tag"].prefix("long") & ~fields["participants"].in_range(
        gte="5"
    )
    scan_info = physical_plan(trips_df.filter(query).select("trip_id")).partition(
        "PushedFilters"
    )[2]
    assert (
        "StringStartsWith(trip_tag,long)" in scan_info
        and "LessThan(participants,5)" in scan_info
    )
    assert "notes" not in scan_info


STEM_GROUPS = {
    "english": "ferry ferries ferried, stop stops stopped stopping, make makes making,"
    " thing things, class classes, need needs needed, thin, her, hero heroes,"
    " try tries tried trying, use uses used using, fly flies, go goes going, agree agrees agreed,"
    " car cars, care cares cared caring, far, fare fares, plan plans planned, plane planes, new,"
    " news, hop hopped, hope hoped hoping, box boxes, die dies died dying, movie movies,"
    " play plays played, travel travelled, add added, ad ads, quote quoted, see sees seeing",
    "french": "cheval chevaux, national nationale nationaux, eau eaux, chanter chantez chantées,"
    " bon bonne bonnes, chat chats",
    "german": "haus häuser häusern hauses, kind kinder kindes, schön schöne schönsten, hase hasen",
    "spanish": "canción canciones, gato gatos gata, hablar hablando hablados, ciudad ciudades,"
    " luz luces, veces vez, índice índices",
}


@pytest.mark.parametrize("language", STEM_GROUPS)
def test_language_analyzer_matches_inflections_and_ignores_stop_words(spark, language):
    stem_groups = [group.split() for group in STEM_GROUPS[language].split(",")]
    stop_words = " ".join(sorted(LANGUAGES[language].stop_words))
    words = [word for group in stem_groups for word in group]
    texts = [f"{stop_words}, {word.title()}!" for word in words]
    df = create_df(spark, "n int, text string", *enumerate(texts))
    field = SearchFields(df, analyzers={"text": language})["text"]
    hits_by_query = matching(
        df,
        **{
            group[-1]: field.match(f"{stop_words} {group[-1]}") for group in stem_groups
        },
    )
    assert [[words[n] for n in hits] for hits in hits_by_query.values()] == stem_groups
